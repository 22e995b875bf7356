"""Documents drawn by importance: like good text rather than like the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.llm.joins import broadcast_if_small
from clinseg.session import cut_lineage
from clinseg.sources.tables import read_table

#: Buckets that words and pairs of neighbouring words are hashed into.
BUCKETS = 1 << 14
#: Occurrences that each bucket is taken to have besides those counted.
SMOOTHING = 1.0
SEED = 17


def ngram_buckets(text: str | None) -> np.ndarray:
    """The buckets of all words and word pairs of a whole text; words are runs without ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    return np.concatenate([hashes, hashes[:-1] * np.uint32(2654435761) + hashes[1:] + np.uint32(1)]) % np.uint32(BUCKETS)


def log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """For each bucket, the log ratio of its probability in the target documents and in all documents.

    Both models are counted over the whole tables.  ``targets`` has the ``doc_id`` of the target documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"], strict=True):
                found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                totals[0] += found
                if target:
                    totals[1] += found
        seen = totals[0].nonzero()[0]
        yield pd.DataFrame({"bucket": seen, "in_all": totals[0, seen], "in_target": totals[1, seen]})

    marks = targets.filter("doc_id is not null").select("doc_id", F.lit(True).alias("target")).distinct()
    rows = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(cut_lineage(marks)), "doc_id", "left")
        .select("text", F.coalesce("target", F.lit(False)).alias("target"))
        .mapInPandas(count, "bucket long, in_all long, in_target long")
        .groupBy("bucket")
        .agg(F.sum("in_all"), F.sum("in_target"))
        .collect()
    )
    counts = np.full((2, BUCKETS), SMOOTHING)
    for bucket, in_all, in_target in rows:
        counts[:, bucket] += in_all, in_target
    of_all, of_target = np.log(counts) - np.log(counts.sum(axis=1, keepdims=True))
    return of_target - of_all


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log of how much likelier a text is under the target model; 0 for a text without words."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[ngram_buckets(x)].sum()) for x in texts], dtype="float64")

    return of(text)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a column, with k from 1 to the number of rows.

    Each pass counts values in 1,000 ranges and goes on with the range that holds the sought one, until few are left.
    """
    low, high, left = *rows.agg(F.min(column), F.max(column)).first(), k
    while True:
        inside = rows.filter(F.col(column).between(low, high))
        width = (high - low) / 1000
        if width <= abs(high) * 1e-13 or inside.limit(2001).count() <= 2000:
            break
        counts = dict(inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("range")).agg(F.struct(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))).collect())
        for at in sorted(counts, reverse=True):
            if left <= counts[at].n:
                low, high = counts[at].low, counts[at].high
                break
            left -= counts[at].n
    for value, count in inside.groupBy(column).count().orderBy(F.desc(column)).collect():
        left -= count
        if left <= 0:
            return value
    raise ValueError("k must be from 1 to the number of rows")


def resample(docs: DataFrame, targets: DataFrame, share: float, seed: int = SEED) -> DataFrame:
    """``doc_id, log_weight, draw, kept`` for every row of ``docs``: a draw without replacement by importance.

    Each document draws its log weight plus Gumbel noise, which depends on ``doc_id`` and ``seed`` alone.  The
    ``share`` of documents with the largest draws is kept, which is a sample in proportion to the weights; documents
    that tie with the last one stay too.  Null and empty texts have the log weight 0.  Without target documents all
    weights are about equal.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = cut_lineage(
        docs.select("doc_id", log_weight(F.col("text"), log_ratios(docs, targets)).alias("log_weight")).withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    )
    count = round(share * scored.count())
    least = kth_largest(scored, "draw", count) if count else float("inf")
    return scored.withColumn("kept", F.col("draw") >= least)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw as large a share of the documents as is of good quality among the labelled ones, preferring text like theirs."""
    labels = read_table(spark, tables_dir, "labels").filter("quality in (0, 1)")
    share = labels.agg(F.avg("quality")).first()[0]
    return resample(read_table(spark, tables_dir, "documents"), labels.filter("quality = 1"), 1.0 if share is None else share)
