"""Conversations out of messages that quote each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinseg.session import cut_lineage

#: Quote marks before a line, each with a space after it or none.
_MARKS = r"^(?:> ?)*"
_PARAGRAPH_END = r"\n\s*\n"
_SENTENCE_END = _PARAGRAPH_END + r"|(?<=[.!?])\s+|(?<=[。！？])"


def quoted_lines(text: Column) -> Column:
    """The text's lines as an array of ``level, line``: how many quote marks a line has, and what follows them."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        return F.struct(F.length(F.replace(marks, F.lit(" "))).alias("level"), F.substring(line, F.length(marks) + 1, F.length(line)).alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), parse)


def _passage(lines: Column, level: int) -> Column:
    """The text of one quote level, without the lines of others."""
    return F.array_join(F.transform(F.filter(lines, lambda x: x.level == level), lambda x: x.line), "\n")


def _letters(passage: Column) -> Column:
    """The passage without case, punctuation and white space, as mail programs wrap lines anew."""
    return F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", "")


def _passage_hash(passage: Column) -> Column:
    """A hash of the passage's letters and digits; null without any."""
    letters = _letters(passage)
    return F.when(letters != "", F.md5(letters.cast("binary")))


def _parts(lines: Column, level: int, pattern: str) -> Column:
    """The letters of each part of one quote level; lines of other levels end a part, as empty ones do."""
    text = F.array_join(F.transform(lines, lambda x: F.when(x.level == level, x.line).otherwise("")), "\n")
    return F.filter(F.transform(F.split(text, pattern), _letters), lambda x: x != "")


def _part_hash(letters: Column) -> Column:
    return F.concat(F.lit("part/"), F.md5(letters.cast("binary")))


def _longest(parts: Column) -> Column:
    return F.array_max(F.transform(parts, lambda x: F.struct(F.length(x).alias("length"), x.alias("letters")))).letters


def _latest_before(said: DataFrame, replies: DataFrame) -> DataFrame:
    """``message_id, looser, said_in`` for each of ``replies`` whose ``passage`` an earlier message has: the latest such.

    Rows are dealt out by passage and id, so that a passage of very many messages spreads over several parts.  Within a
    part the latest message is carried along; a passage that began in earlier parts brings the latest one from there.
    """
    rows = said.select("passage", "message_id", F.lit(None).cast("int").alias("looser"), F.col("message_id").alias("said_in"))
    rows = rows.union(replies.select("passage", "message_id", "looser", F.lit(None).cast("long")))
    parts = cut_lineage(rows.repartitionByRange("passage", "message_id").withColumn("part", F.spark_partition_id()))
    earlier_parts = Window.partitionBy("passage").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    brought = (
        parts.groupBy("passage", "part")
        .agg(F.max("said_in").alias("said_in"))
        .select("passage", "part", F.max("said_in").over(earlier_parts).alias("brought"))
        .filter("brought is not null")
    )
    # nulls come first, so that no message replies to itself
    so_far = Window.partitionBy("passage", "part").orderBy("message_id", "said_in").rowsBetween(Window.unboundedPreceding, 0)
    return (
        parts.withColumn("latest", F.max("said_in").over(so_far))
        .filter("looser is not null")
        .join(F.broadcast(brought), ["passage", "part"], "left")  # no more rows than parts
        .select("message_id", "looser", F.coalesce("latest", "brought").alias("said_in"))
        .filter("said_in is not null")
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id, text`` for every message: what it replies to, and its own words without quotes.

    ``messages`` has ``message_id`` (a long that grows with the time of sending) and ``text``.  A message replies to the
    latest one before it whose own words are what it quotes at the first level, and whose quotes are what it quotes at
    the second level.  If there is none, as where deeper quotes were cut, the own words alone decide.  If only a part of a
    message is quoted, the longest quoted paragraph decides, and then the longest quoted sentence; shorter ones, such as
    greetings, stand in too many messages.  Messages that quote nothing known have no parent.  Null texts are empty; rows
    without an id are left out, and rows that repeat one are one message.
    """
    lines = messages.filter("message_id is not null").select("message_id", "text").dropDuplicates(["message_id"]).select("message_id", quoted_lines(F.col("text")).alias("lines"))
    own, quoted = ([_parts(F.col("lines"), level, pattern) for pattern in (_PARAGRAPH_END, _SENTENCE_END)] for level in (0, 1))
    passages = cut_lineage(
        lines.select(
            "message_id",
            F.trim(_passage(F.col("lines"), 0)).alias("text"),
            *(_passage_hash(_passage(F.col("lines"), level)).alias(f"level{level}") for level in range(3)),
            F.transform(F.array_union(*own), _part_hash).alias("parts"),
            F.array(*(_part_hash(_longest(parts)) for parts in quoted)).alias("quoted_parts"),
        )
    )
    in_context = F.concat_ws("/", "level0", F.coalesce("level1", F.lit("-")))
    quoted_in_context = F.concat_ws("/", "level1", F.coalesce("level2", F.lit("-")))
    said = passages.filter("level0 is not null").select("message_id", F.explode(F.concat(F.array(in_context, F.col("level0")), "parts")).alias("passage"))
    replies = passages.filter("level1 is not null").select("message_id", F.posexplode(F.concat(F.array(quoted_in_context, F.col("level1")), "quoted_parts")).alias("looser", "passage"))
    parents = _latest_before(said, replies).groupBy("message_id").agg(F.min_by("said_in", "looser").alias("parent_id"))
    return passages.join(parents, "message_id", "left").select("message_id", "parent_id", "text")


def build_conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, message_id, parent_id, text`` for every message with an id.

    A conversation is a first message and all that reply to it, directly or not; its id is the first message's.  Ordered
    by ``depth`` and ``message_id``, each message comes after the one it replies to.  The rows of a conversation aren't
    gathered, as one may hold a large part of all messages.

    Each pass makes every message point twice as far up, until it points to a first message.  Passes grow with the
    logarithm of the longest chain, and the later ones only move the messages of long chains.
    """
    linked = cut_lineage(link_quotations(messages))
    first = F.col("parent_id").isNull()
    pointers = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("up"), (~first).cast("long").alias("depth"), first.alias("done"))
    while not (moving := pointers.filter("not done")).isEmpty():
        above = pointers.select(F.col("message_id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        moved = moving.join(above, "up").select("message_id", F.col("further").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"))
        pointers = cut_lineage(pointers.filter("done").union(moved))
    return linked.join(pointers, "message_id").select(F.col("up").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
