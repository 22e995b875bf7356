"""Landing and cataloguing notes: corpus dedup, synthetic ids and dates, file names, catalog rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinseg.functions.columns import has_non_space, hashed_id
from clinseg.session import cut_lineage

NOTE_SOURCE_ID = "SRC_002"
NOTE_SOURCE_NAME = "Clinical Notes Source"


def corpus_scan(corpus: DataFrame, key: str = "idx", text: str = "note", order: str = "pos") -> DataFrame:
    """Keep the corpus key, text and source order, renamed to idx, note, pos."""
    return corpus.select(F.col(key).alias("idx"), F.col(text).alias("note"), F.col(order).alias("pos"))


def dedup_keep_first(corpus: DataFrame) -> DataFrame:
    """The row with the lowest ``pos`` for each exact ``idx``.

    ``min_by`` aggregates with a map-side combine, so a key repeated many times
    is collapsed before the shuffle.
    """
    first = corpus.groupBy("idx").agg(F.min_by(F.struct("note", "pos"), F.col("pos")).alias("r"))
    return first.select("idx", F.col("r.note").alias("note"), F.col("r.pos").alias("pos"))


def take_first_n(rows: DataFrame, n=None) -> DataFrame:
    """The ``n`` rows with the lowest ``pos``; null or 0 keeps all (top-k, no global sort)."""
    if not n:
        return rows
    return rows.orderBy("pos").limit(int(n))


def number_in_order(rows: DataFrame, order: str = "pos", name: str = "row_number") -> DataFrame:
    """Add a gap-free 0-based row number in ``order`` without funnelling rows into one task.

    Rows are range-partitioned and sorted on ``order``; each partition's size
    gives its offset (one small row per partition on the driver), and the
    position inside the partition comes from ``monotonically_increasing_id``.
    The partitioned rows are checkpointed so the count and the numbering see
    the same partitioning.
    """
    parts = cut_lineage(
        rows.repartitionByRange(order).sortWithinPartitions(order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = {r["_pid"]: r["n"] for r in parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1) if offsets \
        else F.lit(0).cast("bigint")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return parts.withColumn(name, (offset + local).cast("bigint")).drop("_pid", "_mid")


def assign_customer_ids(rows: DataFrame) -> DataFrame:
    """Number rows from 0 in source order; customer id is CUST_ plus at least six digits."""
    numbered = number_in_order(rows, "pos")
    return numbered.withColumn("customer_id", F.format_string("CUST_%06d", F.col("row_number")))


def assign_note_dates(rows: DataFrame, start: str = "2018-01-01", end: str = "2023-12-31", seed: int = 42) -> DataFrame:
    """A repeatable, near-uniform date in [start, end] that depends only on seed and idx."""
    days = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days + 1
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("idx")), F.lit(days)).cast("int")
    return rows.withColumn("note_date", F.date_add(F.lit(start).cast("date"), offset))


def plain_prefix(prefix: str) -> str:
    """A folder's name as it stands before file names in the catalog: one slash after ``file:``, none at the end."""
    return ("file:/" + prefix[len("file:///"):] if prefix.startswith("file:///") else prefix).rstrip("/")


def note_documents(notes: DataFrame, prefix: str) -> DataFrame:
    """Landing path ``prefix/<customer>_note_<yyyyMMdd>.json`` and the three-field JSON payload."""
    path = F.concat(F.lit(plain_prefix(prefix) + "/"), F.col("customer_id"), F.lit("_note_"),
                    F.date_format("note_date", "yyyyMMdd"), F.lit(".json"))
    payload = F.to_json(
        F.struct(F.col("customer_id"), F.date_format("note_date", "yyyy-MM-dd").alias("note_date"), F.col("text")),
        {"ignoreNullFields": "false"},
    )
    return notes.withColumn("file_path", path).withColumn("payload", payload)


def note_file_listing(files: DataFrame) -> DataFrame:
    """Files whose path ends with '.json' (case-sensitive), at any depth, with their sizes."""
    return files.filter(F.col("path").endswith(".json")).select("path", "length")


def parse_note_filenames(listing: DataFrame, run_date=None) -> DataFrame:
    """Customer id, note date and file name from each file name.

    With '_note_' in the name, customer and date are the parts around it;
    otherwise the first and last '_' tokens are.  The date is read as
    yyyyMMdd, then yyyy-M-d, and falls back to ``run_date`` (default today).
    """
    run_date = run_date or _dt.date.today()
    base = F.substring_index(F.col("path"), "/", -1)
    name = F.replace(base, F.lit(".json"), F.lit(""))
    has_note = F.contains(name, F.lit("_note_"))
    customer = F.when(has_note, F.substring_index(name, "_note_", 1)).otherwise(F.substring_index(name, "_", 1))
    date_text = F.when(has_note, F.element_at(F.split(name, "_note_"), 2)).when(
        F.contains(name, F.lit("_")), F.substring_index(name, "_", -1)).otherwise(F.lit(""))
    compact = F.when(date_text.rlike(r"^[0-9]{8}\z"), F.try_to_date(date_text, "yyyyMMdd"))
    dashed = F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(date_text, "yyyy-M-d"))
    return listing.select(
        "*",
        name.alias("file_name"),
        customer.alias("customer_id"),
        F.coalesce(compact, dashed, F.lit(run_date).cast("date")).alias("collection_date"),
    )


def catalog_records(listing: DataFrame, run_ts, run_date=None) -> DataFrame:
    """One catalog row per listed .json file: hashed id, size in KB (null when empty), note constants."""
    parsed = parse_note_filenames(note_file_listing(listing), run_date)
    return parsed.select(
        hashed_id(F.col("path")).alias("health_data_id"),
        "customer_id",
        F.lit(NOTE_SOURCE_ID).alias("source_id"),
        F.lit("clinical_note").alias("data_type"),
        "file_name",
        F.col("path").alias("file_path"),
        F.lit("json").alias("file_format"),
        (F.nullif(F.col("length"), F.lit(0)) / F.lit(1024.0)).alias("file_size_kb"),
        "collection_date",
        F.lit(run_ts).cast("timestamp_ntz").alias("ingestion_timestamp"),
        F.lit("FALSE").alias("processed_flag"),
    )


def drop_blank_notes(texts: DataFrame) -> DataFrame:
    """Keep notes whose text has a character that is not Unicode white space."""
    return texts.filter((F.col("status") == "ok") & has_non_space(F.col("text")))
