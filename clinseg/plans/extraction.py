"""Extraction jobs over a folder of tables: responses to feature rows, checks and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.operators import extraction as ex
from clinseg.operators import inference as inf
from clinseg.operators import ingest as ig
from clinseg.operators import lookups as lk
from clinseg.operators import maintenance as mt
from clinseg.operators import trends as tr
from clinseg.session import cut_lineage, new_work_dir, now_ts
from clinseg.sources import notes as nt
from clinseg.sources.sinks import write_table
from clinseg.sources.tables import Tables, appendable_catalog


def parse_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.parse_extraction(Tables(spark, tables_dir).model_response).drop("model_version", "requested_at")


def scalar_features(spark: SparkSession, tables_dir: str, risk_type: str = "risk") -> DataFrame:
    parsed = ex.parse_extraction(Tables(spark, tables_dir).model_response)
    return ex.scalar_features(parsed, risk_type).select(
        "response_id", "health_data_id", "feature_type", "feature_name", "feature_value", "unit")


def symptom_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = ex.parse_extraction(Tables(spark, tables_dir).model_response)
    return ex.symptom_features(parsed).select(
        "response_id", "health_data_id", "symptom_key", "feature_type", "feature_name", "feature_value", "unit")


def feature_rows(spark: SparkSession, tables_dir: str, run_ts=None, extraction_method: str = "llm") -> DataFrame:
    return ex.feature_rows(Tables(spark, tables_dir).model_response, run_ts or now_ts(), extraction_method)


def extraction_contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.extraction_contract_check(ex.parse_extraction(Tables(spark, tables_dir).model_response))


def extraction_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.extraction_status_counts(ex.parse_extraction(Tables(spark, tables_dir).model_response))


def stuck_notes(spark: SparkSession, tables_dir: str, min_attempts: int = 1) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ex.stuck_notes(lk.pending_notes(t.health_record, t.health_feature), t.model_response, min_attempts)


def insert_new_features(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Append new feature rows of the chosen responses, rejecting over-long records whole."""
    work = new_work_dir(spark, "insert_new_features")
    catalog = appendable_catalog(spark, tables_dir, work, ["health_feature"])
    candidates = cut_lineage(ex.feature_rows(Tables(spark, tables_dir).model_response, run_ts or now_ts()))
    rows, rejects = mt.insert_new_features(candidates, catalog["health_feature"].read())
    rows = cut_lineage(rows)
    write_table(rejects, f"{work}/feature_rejects")
    catalog["health_feature"].append(rows)
    return rows.select(*ex.FEATURE_COLUMNS)


def readable_pending_notes(records: DataFrame, features: DataFrame, files: DataFrame, limit=None) -> DataFrame:
    """Pending notes whose file loads as a JSON object with non-blank text: (health_data_id, text)."""
    pending = lk.pending_notes(records, features, limit)
    texts = ig.drop_blank_notes(nt.note_text_load(files))
    return pending.join(texts.select(F.col("path").alias("file_path"), "text"), "file_path", "inner").select(
        "health_data_id", "text")


def extract_features(spark: SparkSession, tables_dir: str, run_ts=None, limit=None,
                     client_factory=None, model_version: str | None = None) -> DataFrame:
    """Batch inference over the readable pending notes; raw answers are written before return.

    Without ``client_factory`` the offline rule extractor answers.
    """
    t = Tables(spark, tables_dir)
    notes = readable_pending_notes(t.health_record, t.health_feature, t.note_files, limit)
    run_ts = run_ts or now_ts()
    if client_factory is None:
        answers = inf.rule_responses(notes, run_ts)
    else:
        answers = inf.model_responses(notes, client_factory, model_version or "model", run_ts)
    return write_table(answers, new_work_dir(spark, "extract_features") + "/model_response")


def process_notes(notes: DataFrame, responses: DataFrame, catalog: dict, work: str, run_ts,
                  extraction_method: str = "llm") -> DataFrame:
    """Extraction step for readable notes: store raw answers, parse, append features all or nothing per note.

    ``notes`` holds (health_data_id, text) of readable pending notes and
    ``responses`` the model answers to choose from.  Rejected notes (an answer
    that is not a JSON object or not JSON, or an over-long row) go to a rejects
    table with a reason and stay pending; every processed note gets an attempt row.
    ``work`` is the folder of this run alone: a repeated run replaces its answers, rejects and attempts.
    """
    raw = cut_lineage(ex.chosen_responses(responses.join(notes.select("health_data_id"), "health_data_id",
                                                         "left_semi")))
    raw.write.mode("overwrite").parquet(f"{work}/raw_responses")
    parsed = cut_lineage(ex.parse_extraction(raw))
    candidates = cut_lineage(ex.feature_rows_from_parsed(parsed, run_ts, extraction_method))
    status_rejects = parsed.filter(F.col("status") != "ok").select(
        "health_data_id", F.concat(F.lit("response "), F.col("status")).alias("reason"))
    rejects = cut_lineage(status_rejects.unionByName(mt.feature_rejects(candidates)))
    accepted = candidates.join(rejects.select("health_data_id"), "health_data_id", "left_anti")
    rows = cut_lineage(mt.new_by_key(accepted, catalog["health_feature"].read(), "feature_id"))
    rejects.withColumn("rejected_at", F.lit(run_ts).cast("timestamp_ntz")).write.mode("overwrite").parquet(
        f"{work}/feature_rejects")
    catalog["health_feature"].append(rows)
    attempts = notes.select("health_data_id").join(
        parsed.select("health_data_id", "status"), "health_data_id", "left").select(
        "health_data_id", F.coalesce(F.col("status"), F.lit("no_response")).alias("status"),
        F.lit(run_ts).cast("timestamp_ntz").alias("attempted_at"))
    attempts.write.mode("overwrite").parquet(f"{work}/extraction_attempts")
    return rows


def ask_model(notes: DataFrame, work: str, run_ts, client_factory=None, model_version: str | None = None) -> DataFrame:
    """Answers to ``notes`` (health_data_id, text), written before anything reads them, as rows of ``model_response``.

    Without ``client_factory`` the offline rule extractor answers.  An answer's ``response_id`` is a hash of its record,
    model and time, so that a repeated run gives the same ids.
    """
    if client_factory is None:
        answers = inf.rule_responses(notes, run_ts)
    else:
        answers = inf.model_responses(notes, client_factory, model_version or "model", run_ts)
    return write_table(answers.withColumn("response_id", F.xxhash64("health_data_id", "model_version", "requested_at")),
                       f"{work}/model_response")


def extraction_accuracy(spark: SparkSession, tables_dir: str, client_factory=None, model_version: str | None = None) -> DataFrame:
    """Ask the model, or the offline rules, about the notes that clinicians reviewed, and compare the answers with what they found."""
    notes = Tables(spark, tables_dir).reviewed_note.filter("reviewed_at is not null").select(
        F.col("note_id").cast("string").alias("health_data_id"), F.coalesce("note", F.lit("")).alias("text"),
        F.col("diagnosis").alias("primary_diagnosis"), "age", "gender", "height", "weight", "medical_department", "symptoms")
    answers = ask_model(notes.select("health_data_id", "text"), new_work_dir(spark, "extraction_accuracy"), now_ts(), client_factory, model_version)
    return tr.extraction_accuracy(ex.parse_extraction(answers), notes)


def extract_note_features(spark: SparkSession, tables_dir: str, run_ts=None, limit=None, store: str | None = None,
                          client_factory=None, model_version: str | None = None) -> DataFrame:
    """Incremental extraction: readable pending notes -> stored answers -> appended feature rows.

    ``store`` is the folder in which earlier runs, also those of ``catalog_notes``, keep their appended rows.  With a
    ``client_factory`` the model is asked about notes that have no stored answer; else they stay pending.
    """
    t = Tables(spark, tables_dir)
    run_ts = run_ts or now_ts()
    work = new_work_dir(spark, "extract_note_features")
    catalog = appendable_catalog(spark, tables_dir, store or work, ["health_record", "health_feature"])
    notes = readable_pending_notes(catalog["health_record"].read(), catalog["health_feature"].read(), t.note_files, limit)
    responses = t.model_response
    if client_factory:
        notes = cut_lineage(notes)
        answered = responses.filter(F.col("response").isNotNull()).select("health_data_id").distinct()
        asked = ask_model(notes.join(answered, "health_data_id", "left_anti"), work, run_ts, client_factory, model_version)
        responses = responses.unionByName(asked)
    rows = process_notes(notes, responses, catalog, work, run_ts)
    return rows.select("feature_id", "health_data_id", "feature_type", "feature_name", "feature_value", "unit",
                       "extraction_method", "model_version", "created_timestamp")


# Reference SQL (DuckDB dialect, tables as views named after them).  Only the
# status of a response - null, not one JSON document, not an object - is stated
# here; field values depend on Python's JSON reading and are tested in Python.
_RESPONSE_STATUS_SQL = """
SELECT response_id, health_data_id, model_version, requested_at,
       CASE WHEN response IS NULL THEN 'call_failed'
            WHEN NOT json_valid(response) THEN 'bad_json'
            WHEN json_type(response) <> 'OBJECT' THEN 'not_object'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM model_response) r
"""

EXTRACTION_STATUS_COUNTS_SQL = f"""
SELECT model_version, status, count(*) AS n, count(DISTINCT health_data_id) AS records
FROM ({_RESPONSE_STATUS_SQL}) s GROUP BY model_version, status
"""

STUCK_NOTES_SQL = f"""
WITH s AS ({_RESPONSE_STATUS_SQL}),
pending AS (SELECT r.health_data_id FROM health_record r
            WHERE r.data_type = 'clinical_note'
              AND NOT EXISTS (SELECT 1 FROM health_feature f WHERE f.health_data_id = r.health_data_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY health_data_id ORDER BY requested_at DESC, response_id DESC) AS rn
           FROM s WHERE health_data_id IN (SELECT health_data_id FROM pending))
SELECT health_data_id, count(*) AS attempts, count(*) FILTER (WHERE status <> 'ok') AS failed,
       max(CASE WHEN rn = 1 THEN status END) AS last_status, max(requested_at) AS last_at
FROM ranked GROUP BY health_data_id
"""
