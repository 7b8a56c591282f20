"""Joins against lookup tables.

Lookup tables (airports, carriers, aircraft) are one row per code after
deduplication, so they are usually tiny, but nothing in their files bounds
them.  ``bounded_broadcast`` checks the row count before hinting a broadcast;
beyond the bound the join stays a shuffle join, which adaptive query
execution may still turn into a broadcast at run time from real sizes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast to every executor without a shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000


def keep_fresh(df: DataFrame) -> DataFrame:
    """Keep ``df`` (memory, spilling to disk) as computed now.

    Spark matches kept data by plan, so a rerun over files that have changed
    since would silently reuse the old rows; any kept copy of the same plan
    is dropped first, and the new rows are computed from the current files.
    """
    df.unpersist()
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small`` unchanged.

    The lookup is kept (memory, spilling to disk) while it is counted, so
    the join that follows reads the kept rows rather than rebuilding them.
    """
    kept = keep_fresh(small)
    n = kept.count()
    return F.broadcast(kept) if n <= max_rows else kept
