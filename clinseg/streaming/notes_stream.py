"""Incremental cataloguing and extraction of newly landed note files.

The landing folder is read as a Structured Streaming file source with an
explicit schema.  Each micro-batch runs the same set-based steps as the batch
jobs - ensure parents, append new records, extract and append features - and
every insert is an anti-join against the stored keys, so a micro-batch that is
replayed after a failure inserts nothing twice.  Progress (which files were
consumed) lives in the checkpoint, so a stopped run resumes where it left off;
late files, whose modification time is older than files already seen, are
still picked up because the file source tracks names, not times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinseg.operators import ingest as ig
from clinseg.plans.catalog import catalog_listing
from clinseg.plans.extraction import process_notes
from clinseg.sources import notes as nt

# One landed file per row: its listing entry and its content.
NOTE_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def notes_batch(catalog: dict, responses: DataFrame, work: str, run_ts, run_date=None):
    """The per-micro-batch step: catalog the batch's files, then extract features of their new records.

    New are the batch's records that were appended, now or by an attempt that stopped; features that are stored already
    aren't added again.  The raw answers, rejects and attempts of each batch go to its own folder, where a replay
    replaces them by the same rows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path", "length", "body").persist()
        try:
            catalog_listing(files.select("path", "length"), catalog, run_ts, run_date)
            records = catalog["health_record"].appended()
            texts = ig.drop_blank_notes(nt.note_text_load(files))
            notes = records.select("health_data_id", F.col("file_path").alias("path")).join(
                texts.select("path", "text"), "path", "inner").select("health_data_id", "text")
            process_notes(notes, responses, catalog, f"{work}/batches/{batch_id}", run_ts)
        finally:
            files.unpersist()

    return run


def run_notes_stream(spark: SparkSession, landing: str, checkpoint: str, catalog: dict, responses: DataFrame,
                     work: str, run_ts, run_date=None, max_files_per_trigger: int | None = None,
                     available_now: bool = True, timeout_s: float | None = None) -> None:
    """Consume the landing folder (JSON Lines of ``NOTE_FILE_SCHEMA``) until it is drained.

    ``catalog`` maps patient, data_source, health_record and health_feature to
    appendable tables; ``responses`` holds the model answers to choose from.
    """
    reader = spark.readStream.schema(NOTE_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.json(landing)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        notes_batch(catalog, responses, work, run_ts, run_date))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
