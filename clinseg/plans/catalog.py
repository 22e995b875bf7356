"""Landing and catalog jobs over a folder of tables.

``land_notes`` turns the note corpus into one JSON document per note;
``catalog_notes`` lists landed files and appends new catalog rows, parents
first, idempotently.  Appends go to a work folder under the shared checkpoint
folder (the input tables are treated as a read-only base snapshot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg import schemas
from clinseg.operators import ingest as ig
from clinseg.operators import lookups as lk
from clinseg.operators import maintenance as mt
from clinseg.session import cut_lineage, new_work_dir, now_ts
from clinseg.sources import notes as nt
from clinseg.sources.sinks import write_table
from clinseg.sources.tables import Tables, appendable_catalog

CATALOG_TABLES = ("patient", "data_source", "health_record")


def corpus_scan(spark: SparkSession, tables_dir: str, key: str = "idx", text: str = "note") -> DataFrame:
    return ig.corpus_scan(Tables(spark, tables_dir).note_corpus, key, text)


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.dedup_keep_first(corpus_scan(spark, tables_dir))


def take_first_n(spark: SparkSession, tables_dir: str, n=None) -> DataFrame:
    return ig.take_first_n(dedup_keep_first(spark, tables_dir), n)


def assign_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.assign_customer_ids(dedup_keep_first(spark, tables_dir)).select("idx", "pos", "row_number", "customer_id")


def assign_note_dates(spark: SparkSession, tables_dir: str, start="2018-01-01", end="2023-12-31", seed=42) -> DataFrame:
    return ig.assign_note_dates(dedup_keep_first(spark, tables_dir), start, end, seed).select("idx", "note_date")


def landed_notes(corpus: DataFrame, limit=None, seed: int = 42) -> DataFrame:
    """Kept corpus rows with their customer id and note date (before writing)."""
    kept = ig.take_first_n(ig.dedup_keep_first(corpus), limit)
    rows = ig.assign_note_dates(ig.assign_customer_ids(kept), seed=seed)
    return rows.select("customer_id", "idx", "note_date", F.col("note").alias("text"))


def note_documents(spark: SparkSession, tables_dir: str, prefix: str = "clinical_notes", limit=None) -> DataFrame:
    notes = landed_notes(corpus_scan(spark, tables_dir), limit)
    return ig.note_documents(notes, prefix).select("customer_id", "file_path", "payload")


def land_notes(spark: SparkSession, tables_dir: str, prefix: str | None = None, limit=None) -> DataFrame:
    """Land the corpus as one JSON file per note under ``prefix``; returns the landed rows."""
    prefix = prefix or new_work_dir(spark, "land_notes") + "/clinical_notes"
    notes = cut_lineage(ig.note_documents(landed_notes(corpus_scan(spark, tables_dir), limit), prefix))
    nt.write_note_documents(notes).agg(F.count(F.lit(1))).collect()
    return notes.select("customer_id", "idx", "note_date", "file_path", "text")


def note_json_sink(spark: SparkSession, tables_dir: str, prefix: str | None = None, limit=None) -> DataFrame:
    """Write the note documents under ``prefix`` and return every file read back."""
    prefix = prefix or new_work_dir(spark, "note_json_sink") + "/clinical_notes"
    docs = ig.note_documents(landed_notes(corpus_scan(spark, tables_dir), limit), prefix)
    nt.write_note_documents(docs).agg(F.count(F.lit(1))).collect()
    return nt.read_note_documents(spark, prefix)


def note_file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.note_file_listing(Tables(spark, tables_dir).note_files)


def parse_note_filenames(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    return ig.parse_note_filenames(note_file_listing(spark, tables_dir), run_date).select(
        "path", "file_name", "customer_id", "collection_date")


CATALOG_RECORD_COLUMNS = ("health_data_id", "customer_id", "file_name", "file_path", "file_size_kb",
                          "collection_date", "source_id", "data_type", "file_format", "processed_flag",
                          "ingestion_timestamp")


def catalog_records(spark: SparkSession, tables_dir: str, run_ts=None, run_date=None) -> DataFrame:
    return ig.catalog_records(Tables(spark, tables_dir).note_files, run_ts or now_ts(), run_date).select(
        *CATALOG_RECORD_COLUMNS)


def note_text_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nt.note_text_load(Tables(spark, tables_dir).note_files)


def drop_blank_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ig.drop_blank_notes(note_text_load(spark, tables_dir)).select("path", "text")


def apply_defaults(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    partial = Tables(spark, tables_dir).health_record.select("health_data_id", "customer_id", "file_path")
    return mt.apply_defaults(partial, run_ts or now_ts())


def ingest_counts(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lk.ingest_counts(catalog_records(spark, tables_dir, run_ts), t.health_record)


def catalog_listing(listing: DataFrame, catalog: dict, run_ts, run_date=None) -> dict:
    """Catalog one listing into appendable tables, parents first; returns what was appended.

    1. placeholder patients for unseen customers, 2. the note source if absent,
    3. records whose id is new - each appended in one commit.  Every insert is
    an anti-join against the stored keys, so replaying a listing appends nothing.
    """
    patients = cut_lineage(mt.ensure_customers(listing, catalog["patient"].read(), run_date))
    catalog["patient"].append(patients)
    source = cut_lineage(mt.ensure_data_source(catalog["data_source"].read()))
    catalog["data_source"].append(source)
    candidates = ig.catalog_records(listing, run_ts, run_date)
    records = cut_lineage(mt.conform(
        mt.new_by_key(candidates, catalog["health_record"].read(), "health_data_id"), schemas.HEALTH_RECORD, run_ts))
    catalog["health_record"].append(records)
    return {"patient": patients, "data_source": source, "health_record": records, "candidates": candidates}


def _catalog(spark, tables_dir, job):
    return appendable_catalog(spark, tables_dir, new_work_dir(spark, job), CATALOG_TABLES)


def _work_of(catalog) -> str:
    return catalog["health_record"].delta_path.rsplit("/", 1)[0]


def ensure_customers(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    catalog = _catalog(spark, tables_dir, "ensure_customers")
    rows = cut_lineage(mt.ensure_customers(Tables(spark, tables_dir).note_files, catalog["patient"].read(), run_date))
    catalog["patient"].append(rows)
    return rows


def ensure_data_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = _catalog(spark, tables_dir, "ensure_data_source")
    rows = cut_lineage(mt.ensure_data_source(catalog["data_source"].read()))
    catalog["data_source"].append(rows)
    return rows


def insert_new_records(spark: SparkSession, tables_dir: str, run_ts=None, run_date=None) -> DataFrame:
    """Append catalog rows whose id is new (parents ensured first); returns the appended rows."""
    catalog = _catalog(spark, tables_dir, "insert_new_records")
    done = catalog_listing(Tables(spark, tables_dir).note_files, catalog, run_ts or now_ts(), run_date)
    return done["health_record"].select(*CATALOG_RECORD_COLUMNS)


def catalog_notes(spark: SparkSession, tables_dir: str, run_ts=None, run_date=None, store: str | None = None) -> DataFrame:
    """The catalog job: list, parse, ensure parents, append new records; inserted/skipped counts are logged.

    ``store`` is a folder that keeps the appended rows for later runs; without it they go to a new work folder.
    """
    catalog = appendable_catalog(spark, tables_dir, store or new_work_dir(spark, "catalog_notes"), CATALOG_TABLES)
    run_ts = run_ts or now_ts()
    base = catalog["health_record"].read()
    done = catalog_listing(Tables(spark, tables_dir).note_files, catalog, run_ts, run_date)
    write_table(lk.ingest_counts(done["candidates"], base), f"{_work_of(catalog)}/ingest_counts", mode="append")
    return done["health_record"].select(
        "health_data_id", "customer_id", "source_id", "data_type", "file_name", "file_path", "file_format",
        "file_size_kb", "collection_date", "ingestion_timestamp", "processed_flag")


# Reference SQL (DuckDB dialect, tables as views named after them) for the
# corpus and listing steps; tests compare the jobs with it.
CORPUS_SCAN_SQL = "SELECT idx, note, pos FROM note_corpus"

DEDUP_KEEP_FIRST_SQL = """
SELECT idx, note, pos FROM (
  SELECT idx, note, pos, row_number() OVER (PARTITION BY idx ORDER BY pos) AS rn FROM note_corpus) c
WHERE rn = 1
"""

ASSIGN_CUSTOMER_IDS_SQL = f"""
SELECT idx, pos, row_number() OVER (ORDER BY pos) - 1 AS row_number,
       'CUST_' || lpad(CAST(row_number() OVER (ORDER BY pos) - 1 AS VARCHAR), 6, '0') AS customer_id
FROM ({DEDUP_KEEP_FIRST_SQL}) d
"""

NOTE_FILE_LISTING_SQL = "SELECT path, length FROM note_files WHERE suffix(path, '.json')"

INGEST_COUNTS_SQL = """
SELECT count(*) AS listed,
       count(*) FILTER (WHERE substring(md5(path), 1, 20) NOT IN (SELECT health_data_id FROM health_record)) AS inserted,
       count(*) FILTER (WHERE substring(md5(path), 1, 20) IN (SELECT health_data_id FROM health_record)) AS skipped
FROM note_files WHERE suffix(path, '.json')
"""

TAKE_FIRST_N_SQL = DEDUP_KEEP_FIRST_SQL

PARSE_NOTE_FILENAMES_SQL = """
WITH f AS (SELECT path, replace(regexp_extract(path, '[^/]*$'), '.json', '') AS file_name
           FROM note_files WHERE suffix(path, '.json')),
p AS (SELECT path, file_name,
             CASE WHEN contains(file_name, '_note_') THEN split_part(file_name, '_note_', 1)
                  ELSE split_part(file_name, '_', 1) END AS customer_id,
             CASE WHEN contains(file_name, '_note_') THEN split_part(file_name, '_note_', 2)
                  WHEN contains(file_name, '_') THEN regexp_extract(file_name, '[^_]*$')
                  ELSE '' END AS date_text
      FROM f)
SELECT path, file_name, customer_id,
       coalesce(CASE WHEN regexp_full_match(date_text, '[0-9]{8}') THEN CAST(try_strptime(date_text, '%Y%m%d') AS DATE) END,
                CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                     THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END,
                current_date) AS collection_date
FROM p
"""

ENSURE_CUSTOMERS_SQL = f"""
SELECT DISTINCT customer_id, 'jane' AS first_name, 'doe' AS last_name, CAST(NULL AS DATE) AS dob,
       CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS phone,
       CAST(NULL AS VARCHAR) AS status
FROM ({PARSE_NOTE_FILENAMES_SQL}) p
WHERE customer_id NOT IN (SELECT customer_id FROM patient WHERE customer_id IS NOT NULL)
"""

ENSURE_DATA_SOURCE_SQL = """
SELECT 'SRC_002' AS source_id, 'Clinical Notes Source' AS source_name, CAST(NULL AS VARCHAR) AS source_type,
       CAST(NULL AS VARCHAR) AS data_domain, CAST(NULL AS VARCHAR) AS storage_location,
       CAST(NULL AS VARCHAR) AS format, CAST(NULL AS DOUBLE) AS size_gb, CAST(NULL AS INTEGER) AS record_count,
       CAST(NULL AS DATE) AS collection_date, CAST(NULL AS VARCHAR) AS license_info,
       CAST(NULL AS VARCHAR) AS description
WHERE NOT EXISTS (SELECT 1 FROM data_source WHERE source_id = 'SRC_002')
"""
