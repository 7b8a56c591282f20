"""flightlens: airline on-time analytics on Spark.

Raw on-time lines and their lookup files (airports, carriers, aircraft) are
typed with built-in column expressions, summarised into traffic, seasonal,
disruption and delay reports, enriched with airport coordinates, and
exported as CSV reports or search-index documents.  Every step is a lazy
DataFrame plan, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
