"""Benchmark passages in training documents, found by spaced-seed hashing."""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.llm.joins import broadcast_if_small, neighbouring_words
from clinseg.session import cut_lineage
from clinseg.sources.tables import read_table

#: Word positions that a seed reads; it ignores those between.  However two words in a window of twelve are
#: replaced, one of the two masks still fits between them.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 4, 5, 6))
#: An overlap is this many neighbouring words, or the whole item if it is shorter, ...
WINDOW = 12
#: ... of which this share are equal.
MIN_EQUAL = 0.8
#: Words of benchmark items that are sent to every executor at a time; a larger benchmark takes more passes.
WORDS_PER_PASS = 1_000_000

#: Most words of a short item that may be replaced.
_BEFORE = 2

WORD = r"[\p{L}\p{N}]+"


def word_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)), lambda x: F.xxhash64(x))


def short_masks(size: int) -> list[tuple[int, ...]]:
    """Masks over a whole item of fewer than ``WINDOW`` words.

    If r of its words may be replaced, its places are dealt into r + 2 groups.  Each mask ignores r of them, so that one mask
    misses the replaced words wherever they are.
    """
    replaced = size - math.ceil(size * MIN_EQUAL)
    groups = [range(i, size, replaced + 2) for i in range(replaced + 2)]
    return sorted({tuple(x for x in range(size) if not any(x in group for group in ignored)) for ignored in combinations(groups, replaced)})


def _seed(number: int, mask: tuple[int, ...]) -> Column:
    words = [F.col(f"near.w{x}") for x in mask]
    return F.when(reduce(Column.__and__, (x.isNotNull() for x in words)), F.xxhash64(F.lit(number), *words))


def _seeds(rows: DataFrame, key: str, position: str, short: tuple[int, ...] = ()) -> DataFrame:
    """``key, position, seed``: the hash of the masked words from each position on, for each mask, and for those of ``short`` items."""
    masks = list(enumerate(MASKS)) + [(100 * size + i, mask) for size in short for i, mask in enumerate(short_masks(size))]
    span = 1 + max(mask[-1] for _, mask in masks)
    if short:  # a text may begin inside an item, after words that count as replaced
        rows = rows.withColumn("words", F.concat(F.array(*[F.lit(None).cast("long")] * _BEFORE), "words"))
    seeds = neighbouring_words(rows, key, span, position).select(key, position, F.explode(F.array(*(_seed(*x) for x in masks))).alias("seed"))
    return seeds.withColumn(position, F.col(position) - _BEFORE) if short else seeds


def _item_seeds(items: DataFrame, short: tuple[int, ...]) -> DataFrame:
    """The seeds of long items at all positions, and those of short ones over their whole length."""
    seeds = _seeds(items.filter(F.size("words") >= WINDOW), "item_id", "item_at")
    for size in short:
        same = items.filter(F.size("words") == size)
        whole = F.struct(*(F.get("words", F.lit(i)).alias(f"w{i}") for i in range(size))).alias("near")
        hashes = F.explode(F.array(*(_seed(100 * size + i, mask) for i, mask in enumerate(short_masks(size)))))
        seeds = seeds.union(same.select("item_id", whole).select("item_id", F.lit(0).alias("item_at"), hashes.alias("seed")))
    return seeds.filter("seed is not null")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item that share a passage, even if some of its words were replaced.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are ignored.  Words are
    runs of letters and digits in lower case.  Returns one row per pair: ``doc_id, item_id``, ``n_equal`` (most
    words of the item found at one alignment), ``n_item_words`` and ``start_word`` (where the item's first word
    falls in the document at the first such alignment; negative if the text begins inside the passage).

    A pair needs an alignment with ``WINDOW`` neighbouring words of which ``MIN_EQUAL`` are equal; an item that is
    shorter has to match over its length; one of fewer than five words has to be there word by word.  Null and
    empty texts, and rows without an id, match nothing.  Repeated rows give one pair.
    """
    items = cut_lineage(
        benchmark.filter("item_id is not null").select("item_id", word_hashes(F.col("text")).alias("words")).filter(F.size("words") > 0).distinct()
    )
    size = F.size("words")
    words, short = items.agg(F.coalesce(F.sum(size), F.lit(0)), F.sort_array(F.collect_set(F.when(size < WINDOW, size)))).first()
    passes = -(-words // WORDS_PER_PASS)
    blocks = [items.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(passes)) == i) for i in range(passes)] if passes > 1 else [items]
    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    best = F.struct(F.col("n_equal"), (-F.col("start_word")).alias("earlier"), F.col("n_item_words"))
    return (
        reduce(DataFrame.union, [_overlaps(texts, block, tuple(short)) for block in blocks])
        .groupBy("doc_id", "item_id")
        .agg(F.max(best).alias("best"))
        .select("doc_id", "item_id", "best.n_equal", "best.n_item_words", (-F.col("best.earlier")).alias("start_word"))
    )


def _sum(flags: Column) -> Column:
    return F.aggregate(flags, F.lit(0), lambda total, x: total + x)


def _overlaps(texts: DataFrame, items: DataFrame, short: tuple[int, ...]) -> DataFrame:
    """Verified alignments with ``items``, which are few enough to be sent to every executor.

    The first pass over the texts finds where seeds meet.  The second one compares the words around, and splits
    into words only the texts that have such places.
    """
    seeds = _item_seeds(items, short)
    hits = cut_lineage(
        _seeds(texts.select("doc_id", word_hashes(F.col("text")).alias("words")), "doc_id", "at", short)
        .join(F.broadcast(seeds), "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start_word"))
        .distinct()
    )
    candidates = hits.groupBy("doc_id").count().select("doc_id")
    words = texts.join(broadcast_if_small(candidates), "doc_id", "left_semi").select("doc_id", word_hashes(F.col("text")).alias("doc_words"))
    equal = F.transform("words", lambda x, i: F.when(F.get("doc_words", F.col("start_word") + i) == x, 1).otherwise(0))
    window = F.least(F.size("equal"), F.lit(WINDOW))
    least = F.ceil(window * MIN_EQUAL)
    return (
        words.join(broadcast_if_small(hits), "doc_id")
        .join(F.broadcast(items), "item_id")
        .select("doc_id", "item_id", "start_word", equal.alias("equal"))
        .withColumn("n_equal", _sum(F.col("equal")))
        .filter(F.col("n_equal") >= least)
        .filter(F.exists(F.sequence(F.lit(1), F.size("equal") - window + 1), lambda i: _sum(F.slice("equal", i, window)) >= least))
        .select("doc_id", "item_id", "n_equal", F.size("equal").alias("n_item_words"), "start_word")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop every document that holds a benchmark passage; the others keep all columns."""
    leaks = cut_lineage(benchmark_overlaps(docs, benchmark).select("doc_id").distinct())
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and places."""
    return benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
