"""Personal data in texts, and the terms that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.llm.joins import broadcast_if_small
from clinseg.session import cut_lineage
from clinseg.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
#: Characters before and after a piece of personal data whose words count as occurring with it.
CONTEXT_CHARS = 80
#: Different contexts in which a term has to stand by the same piece of personal data.
LEAST_CONTEXTS = 3
#: Share of what a piece of personal data tells that a term may tell by itself.
MOST_DISCLOSED = 0.8
#: One in so many texts is counted first, to drop common words.
FIRST_PART = 32

_WORD = r"\p{L}{3,}"
#: Starts are tied to where a run of their characters begins, so that long runs are read once.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What every match of a kind has; texts without it aren't searched.
_SIGNS = {"email": "@", "ip": ".", "phone": "+"}
_SPANS = "array<struct<start:int,end:int,value:string>>"
_BYTE = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def pattern_spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first: an array of ``start, end, value``.

    Spark gives the matches and the pieces between them; their lengths add up to the places.
    """
    found, pieces = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast(_SPANS)

    def add(done: Column, pair: Column) -> Column:
        start = done.at + F.length(pair.piece)
        end = start + F.length(pair.value)
        return F.struct(end.alias("at"), F.array_append(done.spans, F.struct(start.alias("start"), end.alias("end"), pair.value.alias("value"))).alias("spans"))

    pairs = F.zip_with(found, F.slice(pieces, 1, F.size(found)), lambda value, piece: F.struct(value.alias("value"), piece.alias("piece")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done.spans)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """If the check sum of a card number is right: every second digit from the right counts twice, less 9 if over 9."""

    def worth(place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        return F.when(place % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def personal_spans(text: Column) -> Column:
    """Emails, IP addresses, card and phone numbers of a text: an array of ``start, rank, end, kind, value`` in order."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_spans_of_kind(text, rank) for rank in range(4))))


def _spans_of_kind(text: Column, rank: int) -> Column:
    kind = KINDS[rank]
    spans = pattern_spans(text, _PATTERNS[kind])
    if kind in _SIGNS:
        spans = F.when(F.contains(text, F.lit(_SIGNS[kind])), spans).otherwise(F.array().cast(_SPANS))
    return _ranked(F.filter(spans, lambda x: _valid(kind, x.value)), rank)


def _ranked(spans: Column, rank: int) -> Column:
    return F.transform(spans, lambda x: F.struct(x.start.alias("start"), F.lit(rank).alias("rank"), x.end.alias("end"), F.lit(KINDS[rank]).alias("kind"), x.value.alias("value")))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))))


def disclosing_terms(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """``value, term``: words that tell most of what a piece of personal data tells.

    ``mentions`` has a row for each ``value`` with the ``context`` it stands in and the ``text_hash`` of its text.  A term
    is judged by how many texts of the corpus have it and how many have it by the value; copies of a text count once
    everywhere.  The value tells -log p(value); the term tells log p(value | term) / p(value) of it.  Only terms that stand
    by a value in ``LEAST_CONTEXTS`` different contexts are weighed, as fewer say nothing about a word.

    A term is in no fewer texts than those where it stands by any value, nor than in any part of the corpus.  Judged by
    these alone, common words drop out before the whole corpus is counted.
    """
    texts = docs.select("text", F.xxhash64("text").alias("text_hash"))
    total = texts.select("text_hash").distinct().count()
    contexts = mentions.select("value", "context", "text_hash").distinct()
    of_value = (
        contexts.groupBy("value")
        .agg(F.count_distinct(F.xxhash64("context")).alias("contexts"), F.count_distinct("text_hash").alias("value_texts"))
        .filter((F.col("contexts") >= LEAST_CONTEXTS) & (F.col("value_texts") < total))
        .drop("contexts")
    )
    words = lambda column: F.explode(F.array_distinct(F.regexp_extract_all(F.lower(column), F.lit(_WORD), F.lit(0)))).alias("term")
    near = contexts.select("text_hash", words("context")).groupBy("term").agg(F.count_distinct("text_hash").alias("texts"))
    told = 1 + F.log(F.col("together") / F.col("texts")) / -F.log(F.col("value_texts") / F.lit(float(max(total, 2))))
    pairs = cut_lineage(
        contexts.join(of_value, "value")
        .select("value", "value_texts", "text_hash", F.xxhash64("context").alias("context_hash"), words("context"))
        .groupBy("value", "value_texts", "term")
        .agg(F.count_distinct("context_hash").alias("contexts"), F.count_distinct("text_hash").alias("together"))
        .filter(F.col("contexts") >= LEAST_CONTEXTS)
        .join(near, "term")
        .filter(told >= MOST_DISCLOSED)
        .drop("texts", "contexts")
    )
    if pairs.isEmpty():
        return pairs.select("value", "term")

    def counted(rows: DataFrame) -> DataFrame:
        terms = cut_lineage(pairs.select("term").distinct())
        return rows.select("text_hash", words("text")).join(broadcast_if_small(terms), "term").groupBy("term").agg(F.count_distinct("text_hash").alias("texts"))

    in_part = counted(texts.filter(F.pmod("text_hash", F.lit(FIRST_PART)) == 0))
    pairs = cut_lineage(pairs.join(in_part, "term", "left").filter(F.col("texts").isNull() | (told >= MOST_DISCLOSED)).drop("texts"))
    return pairs.join(counted(texts), "term").filter(told >= MOST_DISCLOSED).select("value", "term")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans, clean`` for every row of ``docs`` (``doc_id, text``).

    ``base`` is what the patterns find and ``spans`` that with terms, as arrays like those of ``personal_spans``; places count characters
    from 0 and ends are exclusive.  A term is a word that gives away personal data of the same text.  ``clean`` is the text without
    any of them.  Null and empty texts have empty arrays and stay as they are.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    around = lambda x: F.concat_ws(
        " | ", F.substring("text", F.greatest(x.start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(x.start, F.lit(CONTEXT_CHARS))), F.substring("text", x.end + 1, F.lit(CONTEXT_CHARS))
    )
    based = rows.withColumn("base", personal_spans(F.col("text")))
    mentions = cut_lineage(based.select("text_hash", F.inline(F.transform("base", lambda x: F.struct(x.value.alias("value"), around(x).alias("context"))))))
    telling = cut_lineage(mentions.join(disclosing_terms(rows, mentions), "value").groupBy("text_hash").agg(F.collect_set("term").alias("terms")))
    places = F.filter(pattern_spans(F.col("text"), _WORD), lambda x: F.array_contains("terms", F.lower(x.value)))
    # a word within an address or number is covered by it
    free = F.filter(_ranked(places, KINDS.index("term")), lambda x: ~F.exists("base", lambda y: (x.start < y.end) & (y.start < x.end)))
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", free)))
    found = based.join(broadcast_if_small(telling), "text_hash", "left").select("doc_id", "text", "base", spans.alias("spans"))
    return found.select("doc_id", "base", "spans", F.when(F.size("spans") > 0, sanitised(F.col("text"), F.col("spans"))).otherwise(F.col("text")).alias("clean"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, and terms by ``[TERM]``; of overlapping ones the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def put(done: Column, span: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.when(span.start < done.at, F.struct(F.greatest(done.at, span.end).alias("at"), done.text.alias("text"))).otherwise(
            F.struct(span.end.alias("at"), F.concat(done.text, F.substring(text, done.at + 1, span.start - done.at), label).alias("text"))
        )

    return F.aggregate(spans, start, put, lambda done: F.concat(done.text, F.substring(text, done.at + 1, F.length(text))))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document, and the hash of its text without them (null for a null text)."""
    count = lambda kind: F.size(F.filter("base", lambda x: x.kind == kind)).cast("long").alias("n_" + kind)
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.sha2(F.col("clean").cast("binary"), 256).alias("clean_sha256"),
    )
