"""Readers for the on-time lines, the lookup files and saved reports."""
