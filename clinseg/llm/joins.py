"""Joins that depend on a checked size, and rows of neighbouring words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that every executor can hold.
BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``rows`` for a broadcast if they are counted to be few; else Spark shuffles them.

    For narrow rows that were written or checkpointed before, so that counting is cheap.
    """
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def neighbouring_words(rows: DataFrame, key: str, span: int, position: str) -> DataFrame:
    """A row for each word of the array ``words``: ``key``, ``position`` (from 0) and ``near``.

    ``near`` has the fields ``w0`` to ``w<span-1>``: the word and those after it, null beyond the end.
    """
    shifted = F.arrays_zip(*(F.slice("words", 1 + i, F.size("words")).alias(f"w{i}") for i in range(span)))
    return rows.select(key, F.posexplode(shifted).alias(position, "near"))
