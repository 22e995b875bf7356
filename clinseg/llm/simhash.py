"""Near-duplicate documents: SimHash fingerprints linked through a pigeonring filter."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clinseg.llm.components import connected_components
from clinseg.llm.joins import broadcast_if_small
from clinseg.session import cut_lineage
from clinseg.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints of a bucket up to which they are compared pair by pair.
PAIRWISE_BUCKET = 16

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, as a signed number.

    Words are runs without ASCII white space, with A-Z in lower case.  A bit is set if more than half of the
    text's shingles, repeats included, have it set in their XXH64 (seed 42).  A text with fewer words than a
    shingle is one shingle; a text without words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # on bytes, both see ASCII only
    if not words:
        return 0
    shingles = [b" ".join(x) for x in zip(*(words[i:] for i in range(shingle_words)), strict=False)] or [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(x, 42) for x in shingles), np.uint64, len(shingles))
    bytes_seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = (bytes_seen.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every document."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, shingle_words) for x in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def chain_budgets(max_bits: int) -> list[list[tuple[int, int]]]:
    """For each segment of the fingerprint: (mask, most differing bits) of the chains that start there.

    The 64 bits lie on a ring of ``2 * max_bits + 1`` segments.  If two fingerprints differ in at most
    ``max_bits`` bits, then from some segment on every chain of l consecutive segments differs in at most
    l / segments of that budget, rounded down.  Chains of two segments get a budget of 0: they are equal.
    """
    count = 2 * max_bits + 1
    bounds = [round(64 * i / count) for i in range(count + 1)]
    segments = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:], strict=False)]
    return [
        [(sum(segments[(start + i) % count] for i in range(length)), max_bits * length // count) for length in range(2, count + 1)]
        for start in range(count)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join every two fingerprints of ``nodes`` at ``max_bits`` or fewer differing bits.

    ``nodes`` has ``node`` (a long) and ``fingerprint``, each fingerprint once.  ``max_bits`` is even.  Pairs
    that are close are linked directly or through others that are close to both.

    Fingerprints meet in a bucket if two neighbouring segments are equal; longer chains of segments then have to
    keep within their budgets before the whole fingerprints are compared.  A bucket with many fingerprints, as a
    large family of near copies gives, isn't compared pair by pair.  Its fingerprints go instead to each value
    within half the distance of them: two of them share such a value exactly if they are close, and the few
    that share one are linked to the first.
    """
    if max_bits < 2 or max_bits % 2:
        raise ValueError("max_bits must be an even number from 2")
    budgets = chain_budgets(max_bits)
    bucketed = nodes.select(
        "node",
        "fingerprint",
        F.explode(
            F.array(*(F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_signed(chains[0][0]))).alias("part")) for i, chains in enumerate(budgets)))
        ).alias("bucket"),
    )
    sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = cut_lineage(bucketed.join(sizes, "bucket"))

    few = shared.filter(F.col("members") <= PAIRWISE_BUCKET)
    one, other = few.alias("one"), few.alias("other")
    differing = F.col("one.fingerprint").bitwiseXOR(F.col("other.fingerprint"))
    within = F.lit(False)
    for start, chains in enumerate(budgets):
        kept = F.col("one.bucket.start") == start
        for mask, most in chains[1:]:  # the last chain is the whole ring: the full check
            kept &= F.bit_count(differing.bitwiseAND(F.lit(_signed(mask)))) <= most
        within |= kept
    pairs = one.join(other, (F.col("one.bucket") == F.col("other.bucket")) & (F.col("one.node") < F.col("other.node")) & within)

    flips = [sum(1 << i for i in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    many = shared.filter(F.col("members") > PAIRWISE_BUCKET).select("node", "fingerprint").distinct()
    balls = (
        many.select("node", F.explode(F.array(*(F.lit(_signed(x)) for x in flips))).alias("flip"), "fingerprint")
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
        .agg(F.collect_list("node").alias("near"))  # no more than there are flips
        .filter(F.size("near") > 1)
        .select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
        .filter("a <> b")
    )
    return pairs.select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).union(balls)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``, others are ignored).

    ``fingerprint`` is 16 hex digits.  ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at ``max_bits`` or fewer differing bits, itself included.  Texts without words, and null texts,
    have fingerprint 0 and link like any other.  A row without a ``doc_id`` gets the component of its equals,
    or null if it has none, and links nothing.  A repeated row is returned as often as it occurs.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).filter("node is not null"))
    groups = connected_components(close_fingerprints(nodes, max_bits))
    component = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(component, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates, all columns as they are.

    Of rows that repeat a ``doc_id`` one stays.  Rows without a ``doc_id`` can't be told apart and all stay.
    """
    found = cut_lineage(near_duplicates(docs).filter("doc_id is not null"))
    surplus = cut_lineage(found.filter("doc_id <> component_id").select("doc_id").distinct())
    repeated = found.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    kept = docs.join(broadcast_if_small(surplus), "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_anti").select(*docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
