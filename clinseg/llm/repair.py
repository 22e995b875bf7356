"""Faults in conversations, and the cheapest edits that mend them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinseg.llm import edit_paths as ep
from clinseg.llm.joins import broadcast_if_small
from clinseg.session import cut_lineage, new_work_dir
from clinseg.sources.sinks import write_table

_SPACE = " \t\n\x0b\x0c\r"
#: Messages of a stretch whose edits are searched at once.
_STRETCH = 20_000
_REGULAR = {"su", "ua", "au"}
_ORDER = ("conv_id", "turn", "role", "text")
_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_ROLES = {ep.USER: "user", ep.ASSISTANT: "assistant"}

_PATHS = "array<array<struct<cost:long,edits:string>>>"
_STRETCHES = (
    "conv_id long, task int, number int, initials string, first_turn long, last_turn long, turns long, "
    "blank long, duplicate long, truncated long, illegal long, paths " + _PATHS
)
_AUDITS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(x.to_pylist() for x in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in waiting], schema)
            waiting = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in waiting], schema)


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def messages_with_faults(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` once each, with ``copies``, and ``fault`` of the first copy: blank, duplicate, truncated or null.

    Further copies are blank too, or else duplicates.  The table is written, since later steps read it more than once.
    """
    rows = messages.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    counted = rows.groupBy(*_ORDER).agg(F.count("*").alias("copies"))
    spoken = F.unhex(F.sha2(F.concat_ws("\0", "role", "text"), 256))
    distinct = write_table(counted.withColumn("spoken", spoken), new_work_dir(messages.sparkSession, "conversations"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"))
    repeated = cut_lineage(distinct.groupBy("conv_id", "spoken").agg(F.min(place).alias("first"), F.count("*").alias("times")).filter("times > 1").drop("times"))
    end = F.rtrim(F.col("text"), F.lit(_SPACE))
    fault = (
        F.when(end == "", "blank").when(F.col("first") < place, "duplicate").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return distinct.join(broadcast_if_small(repeated), ["conv_id", "spoken"], "left").select(*_ORDER, "copies", fault.alias("fault"))


def _stretches(rows: Iterable[tuple], task: int) -> Iterator[tuple]:
    """Summaries of neighbouring messages of a conversation, from rows in order: ``conv_id, turn, initial, fault, copies``."""
    for conv_id, group in groupby(rows, key=itemgetter(0)):
        number, letters, initials, turns, counts = 0, [], [], [], dict.fromkeys(_COUNTS, 0)

        def summary() -> tuple:
            spoken = "".join(initials)
            illegal = sum(x + y not in _REGULAR for x, y in zip(spoken, spoken[1:], strict=False))
            ways = [[path and {"cost": path[0], "edits": path[1]} for path in start] for start in ep.paths("".join(letters))]
            ends = (turns[0], turns[-1]) if turns else (None, None)
            return (conv_id, task, number, spoken[0] + spoken[-1], *ends, len(turns), counts["blank"], counts["duplicate"], counts["truncated"], illegal, ways)

        for _, turn, initial, fault, copies in group:
            if turn is not None and (not turns or turns[-1] != turn):
                turns.append(turn)
            for copy in range(copies):
                if len(letters) == _STRETCH:
                    yield summary()
                    number, letters, initials, turns, counts = number + 1, [], [], turns[-1:], dict.fromkeys(_COUNTS, 0)
                found = fault if copy == 0 or fault == "blank" else "duplicate"
                if found:
                    counts[found] += 1
                letters.append("-" if found in ("blank", "duplicate") else initial.upper() if found else initial)
                initials.append(initial)
        yield summary()


def _audits(rows: Iterable[tuple]) -> Iterator[tuple]:
    """One audit for each conversation, from its stretches in order."""
    for conv_id, stretches in groupby(rows, key=itemgetter(0)):
        best, before, first, last, turns, totals = ep.beginnings(), "", None, None, 0, [0] * len(_COUNTS)
        for _, _, _, initials, start, end, count, *counts, ways in stretches:
            totals = [x + y for x, y in zip(totals, counts, strict=True)]
            totals[-1] += bool(before) and before + initials[0] not in _REGULAR
            before = initials[-1]
            turns += count - (start is not None and start == last)
            first, last = (start if first is None else first), (last if end is None else end)
            best = ep.joined(best, [[path and (path["cost"], path["edits"]) for path in x] for x in ways])
        cost, audit = min(best[x] for x in ep.ENDS if best[x])
        yield (conv_id, 0 if first is None else last - first + 1 - turns, *totals, cost, audit)


def audit_conversations(faulty: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` of each conversation of ``messages_with_faults``.

    Messages stand by turn (nulls first), then by role and text.  ``gaps`` counts the turns missing between the first and
    the last, ``illegal`` the neighbours whose roles don't follow each other.  ``audit`` has a letter for each edit in order:
    keep, rerole, delete or insert.  It is the cheapest way to an optional system message and then users and assistants in turn.

    Rows are sorted over all tasks, so that a long conversation lies in several.  Each task searches the ways through its
    stretch from every state that it could begin in, and these are joined in order.
    """
    initial = F.substring("role", 1, 1)
    narrow = ("conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"), "fault", "copies")
    stretch_schema, audit_schema = _arrow(_STRETCHES), _arrow(_AUDITS)
    stretches = (
        faulty.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).select(*narrow)
        .mapInArrow(lambda x: _batches(_stretches(_rows(x), TaskContext.get().partitionId()), stretch_schema), _STRETCHES)
    )
    ordered = stretches.repartition("conv_id").sortWithinPartitions("conv_id", "task", "number")
    return cut_lineage(ordered.mapInArrow(lambda x: _batches(_audits(_rows(x)), audit_schema), _AUDITS))


def _repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
    """``conv_id, place, edit, role, text`` of every message that stays, from an audit and then the messages in order."""
    for conv_id, group in groupby(rows, key=itemgetter(0)):
        edits = iter(next(group)[1])
        state, place = ep.START, 0

        def up_to_message() -> Iterator[str]:
            for edit in edits:
                yield edit
                if edit != ep.INSERT:
                    return

        def mended(edit: str, role: str, text: str) -> tuple:
            nonlocal state, place
            if edit == ep.KEEP:
                state = {"s": ep.SYSTEM, "u": ep.USER, "a": ep.ASSISTANT}[role[0]]
            else:
                state = ep.FOLLOWING[state]
                role = _ROLES[state]
            place += 1
            return conv_id, place - 1, edit, role, "" if edit == ep.INSERT else text

        for _, _, role, text, copies in group:
            for _ in range(copies):
                yield from (mended(edit, role, text) for edit in up_to_message() if edit != ep.DELETE)
        yield from (mended(edit, "", "") for edit in edits)


def _hashes(rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, messages in groupby(_repaired(rows), key=itemgetter(0)):
        digest = hashlib.sha256()
        for _, place, _, role, text in messages:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield conv_id, digest.hexdigest()


def _mended(faulty: DataFrame, audits: DataFrame, of, schema: str) -> DataFrame:
    """Run ``of`` on each audit followed by its conversation's messages.  They pass as a stream; none is kept in memory."""
    arrow = _arrow(schema)
    first = audits.select("conv_id", "audit", *(F.lit(None).cast(kind).alias(x) for x, kind in (("turn", "long"), ("role", "string"), ("text", "string"), ("copies", "long"))))
    rows = first.unionByName(faulty.select("*", F.lit(None).cast("string").alias("audit")).drop("fault"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    return ordered.select("conv_id", "audit", "role", "text", "copies").mapInArrow(lambda x: _batches(of(_rows(x)), arrow), schema)


def repaired_messages(faulty: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place`` (from 0), ``edit, role, text``."""
    return _mended(faulty, audits, _repaired, "conv_id long, place long, edit string, role string, text string")


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The audit of every conversation, with ``repaired_sha256``: the hash of its repaired lines ``role:text``.

    ``messages`` has ``conv_id, turn, role, text``; other columns are ignored.  Null roles and texts count as a space, and rows
    without ``conv_id`` are left out.  Equal rows are duplicates of the first of them.  The hash runs over a conversation's
    whole text in order, so one task reads it, as a stream.
    """
    faulty = messages_with_faults(messages)
    audits = audit_conversations(faulty)
    hashes = _mended(faulty, audits, _hashes, "conv_id long, repaired_sha256 string")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return audits.join(hashes, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
