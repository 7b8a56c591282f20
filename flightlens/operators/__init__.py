"""Reports over typed flights: each function maps DataFrames to a DataFrame."""
