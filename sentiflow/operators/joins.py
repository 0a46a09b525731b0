"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side that is broadcast, in bytes of its values as text.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(side: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """`side` marked for broadcast when its values take at most `max_bytes`.

    A larger side is returned unmarked, so Spark plans a shuffle join (and AQE can still
    split skewed partitions or switch to broadcast at run time).
    """
    size = side.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(side) if size <= max_bytes else side
