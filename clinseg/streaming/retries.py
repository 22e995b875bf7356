"""The retry queue of the extraction: answers arrive as a stream until each pending note has a usable one.

Every attempt is kept in a log, one folder for each micro-batch, where a replay replaces it by the same rows.  The queue is
worked out from the log, so it doesn't depend on how the attempts were cut into batches.  Which files were read lies in the
stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.operators import extraction as ex
from clinseg.operators import maintenance as mt
from clinseg.session import cut_lineage
from clinseg.sources.tables import AppendableTable

ANSWERS = "response_id long, health_data_id string, requested_at timestamp_ntz, model_version string, response string, error string"
LOG = "health_data_id string, response_id long, requested_at timestamp_ntz, features int, error string"


def attempts_of(parsed: DataFrame) -> DataFrame:
    """Parsed responses as rows of the log.  ``features`` is null for a failed attempt, and ``error`` says why it failed.

    An answer that gives no feature row, or one that is too long for the table, is rejected.
    """
    fits = mt.fits_table(ex.feature_entries())
    usable = (F.col("status") == "ok") & fits
    return parsed.select(
        "health_data_id", "response_id", "requested_at", F.when(usable, F.size(ex.feature_ids())).alias("features"),
        F.when(~usable, F.coalesce("error", F.when(F.col("status") == "ok", "rejected").otherwise(F.col("status")))).alias("error"))


def retry_step(pending: DataFrame, features: AppendableTable, log: str, run_ts):
    """What a micro-batch does: log the attempts at ``pending`` notes, and append the features of each note's first usable answer.

    A note that got features in an earlier batch, or in one that stopped, is left alone.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        relevant = batch.join(pending.select("health_data_id"), "health_data_id", "left_semi")
        parsed = cut_lineage(ex.parse_extraction(relevant, keep=("model_version", "requested_at", "error")))
        attempts_of(parsed).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
        logged = batch.sparkSession.read.schema(LOG).parquet(f"{log}/batch={batch_id}")
        done = features.appended().select("health_data_id").distinct()
        first = logged.filter("features is not null").groupBy("health_data_id").agg(F.min("response_id").alias("response_id")).join(done, "health_data_id", "left_anti")
        answers = parsed.join(first, ["health_data_id", "response_id"], "left_semi")
        features.append(cut_lineage(mt.new_by_key(ex.feature_rows_from_parsed(answers, run_ts), features.read(), "feature_id")))

    return run


def retry_queue(log: DataFrame, retry_after: str = "1 day") -> DataFrame:
    """One row for each note with an attempt: ``outcome`` (extracted or waiting), ``tries``, ``last_error``, ``extracted_at``, ``features`` and ``next_try_at``.

    A note's attempts go in the order of ``response_id``.  Those after the first success don't count, and repeated ones count once.
    """
    attempts = log.select("health_data_id", "response_id", "requested_at", "features", "error").distinct()
    success = F.min(F.when(F.col("features").isNotNull(), F.col("response_id"))).alias("success")
    first = attempts.groupBy("health_data_id").agg(success)
    counted = attempts.join(first, "health_data_id").filter("success is null or response_id <= success")
    failed = F.col("features").isNull()
    queue = counted.groupBy("health_data_id").agg(
        F.count("*").alias("tries"), F.max_by("error", F.when(failed, F.col("response_id"))).alias("last_error"),
        F.max(F.when(~failed, F.col("requested_at"))).alias("extracted_at"), F.max("features").alias("features"), F.max("requested_at").alias("last_at"))
    waiting = F.col("extracted_at").isNull()
    return queue.select(
        "health_data_id", F.when(waiting, "waiting").otherwise("extracted").alias("outcome"), "tries", "last_error", "extracted_at",
        F.coalesce("features", F.lit(0)).cast("long").alias("features"),
        F.when(waiting, F.col("last_at") + F.expr(f"interval {retry_after}")).alias("next_try_at"))


def run_retries(spark: SparkSession, answers: str, checkpoint: str, pending: DataFrame, features: AppendableTable, log: str, run_ts,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the answer files (Parquet rows of ``model_response``) that arrived since the last run, and return the queue.

    ``pending`` are the notes to try, as they were when the log was begun; a restart gets the same ones.  Files have to arrive in the order of
    ``response_id`` for a note's features to come from its first usable answer.
    """
    reader = spark.readStream.schema(ANSWERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(answers).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(retry_step(cut_lineage(pending), features, log, run_ts)).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return retry_queue(spark.read.schema(LOG).parquet(log))
