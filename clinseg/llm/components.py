"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinseg.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that it can reach.

    ``links`` has two ``long`` columns ``a`` and ``b``; order, repeats and self-links don't matter, and rows
    with a null are ignored.  Returns ``node, component`` with one row per node that has a link to another.

    Each pass replaces links by links to smaller neighbours (large-star, then small-star) until nothing
    changes, which takes a number of passes logarithmic in the length of the chains.  The links are written to
    the shared checkpoint folder after each pass; the driver sees two numbers a pass.
    """
    stars = cut_lineage(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    )
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = cut_lineage(_small_star(_large_star(stars)))
    return stars.select("node", F.col("near").alias("component")).union(
        stars.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    )


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = stars.union(stars.select("near", "node"))
    least = both.groupBy(F.col("node").alias("centre")).agg(F.min("near").alias("low"))
    return (
        both.join(least, both.node == least.centre)
        .filter("near > node")
        .select(F.col("near").alias("node"), F.least("low", "centre").alias("near"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy(F.col("node").alias("centre")).agg(F.min("near").alias("low"))
    moved = stars.join(least, stars.node == least.centre).select(F.col("near").alias("node"), "low")
    return moved.union(least).filter("node <> low").select("node", F.col("low").alias("near")).distinct()
