"""Each job against the reference SQL beside it, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from clinseg.plans import catalog, extraction, lookups, monitoring, segments, summary

CASES = {
    "landing_catalog_diff": (monitoring.landing_catalog_diff, monitoring.LANDING_CATALOG_DIFF_SQL),
    "segment_migration": (monitoring.segment_migration, monitoring.SEGMENT_MIGRATION_SQL),
    "customer_risk_premiums": (monitoring.customer_risk_premiums, monitoring.CUSTOMER_RISK_PREMIUMS_SQL),
    "patient_risk_trend": (monitoring.patient_risk_trend, monitoring.PATIENT_RISK_TREND_SQL),
    "segment_inertia": (monitoring.segment_inertia, monitoring.SEGMENT_INERTIA_SQL),
    "segment_new_records": (monitoring.segment_new_records, monitoring.SEGMENT_NEW_RECORDS_SQL),
    "symptom_pairs": (monitoring.symptom_pairs, monitoring.SYMPTOM_PAIRS_SQL),
    "underwriting_snapshot": (monitoring.underwriting_snapshot, monitoring.UNDERWRITING_SNAPSHOT_SQL),
    "risk_based_premiums": (monitoring.risk_based_premiums, monitoring.RISK_BASED_PREMIUMS_SQL),
    "patient_summary_refresh": (summary.patient_summary_refresh, summary.PATIENT_SUMMARY_REFRESH_SQL),
    "corpus_scan": (catalog.corpus_scan, catalog.CORPUS_SCAN_SQL),
    "dedup_keep_first": (catalog.dedup_keep_first, catalog.DEDUP_KEEP_FIRST_SQL),
    "assign_customer_ids": (catalog.assign_customer_ids, catalog.ASSIGN_CUSTOMER_IDS_SQL),
    "note_file_listing": (catalog.note_file_listing, catalog.NOTE_FILE_LISTING_SQL),
    "ingest_counts": (catalog.ingest_counts, catalog.INGEST_COUNTS_SQL),
    "records_join_features": (lookups.records_join_features, lookups.RECORDS_JOIN_FEATURES_SQL),
    "records_left_join_features": (lookups.records_left_join_features, lookups.RECORDS_LEFT_JOIN_FEATURES_SQL),
    "records_by_date_range": (lookups.records_by_date_range, lookups.RECORDS_BY_DATE_RANGE_SQL),
    "records_by_key": (lookups.records_by_key, lookups.RECORDS_BY_KEY_SQL),
    "pending_notes": (lookups.pending_notes, lookups.PENDING_NOTES_SQL),
    "pending_by_flag": (lookups.pending_by_flag, lookups.PENDING_BY_FLAG_SQL),
    "customer_records": (lookups.customer_records, lookups.CUSTOMER_RECORDS_SQL),
    "related_rows": (lookups.related_rows, lookups.RELATED_ROWS_SQL),
    "record_count_by_customer": (lookups.record_count_by_customer, lookups.RECORD_COUNT_BY_CUSTOMER_SQL),
    "feature_count_by_record": (lookups.feature_count_by_record, lookups.FEATURE_COUNT_BY_RECORD_SQL),
    "foreign_key_orphans": (lookups.foreign_key_orphans, lookups.FOREIGN_KEY_ORPHANS_SQL),
    "feature_matrix": (segments.feature_matrix, segments.FEATURE_MATRIX_SQL),
    "department_matrix": (segments.department_matrix, segments.DEPARTMENT_MATRIX_SQL),
    "eligible_departments": (segments.eligible_departments, segments.ELIGIBLE_DEPARTMENTS_SQL),
    "department_overview": (segments.department_overview, segments.DEPARTMENT_OVERVIEW_SQL),
    "clean_matrix": (segments.clean_matrix, segments.CLEAN_MATRIX_SQL),
    "category_codes": (segments.category_codes, segments.CATEGORY_CODES_SQL),
    "standardize": (segments.standardize, segments.STANDARDIZE_SQL),
    "cluster_sizes": (segments.cluster_sizes, segments.CLUSTER_SIZES_SQL),
    "age_risk_points": (segments.age_risk_points, segments.AGE_RISK_POINTS_SQL),
    "cluster_profile": (segments.cluster_profile, segments.CLUSTER_PROFILE_SQL),
    "department_cluster_stats": (segments.department_cluster_stats, segments.DEPARTMENT_CLUSTER_STATS_SQL),
    "department_summary": (segments.department_summary, segments.DEPARTMENT_SUMMARY_SQL),
    "patient_symptom_summary": (segments.patient_symptom_summary, segments.PATIENT_SYMPTOM_SUMMARY_SQL),
    "take_first_n": (catalog.take_first_n, catalog.TAKE_FIRST_N_SQL),
    "parse_note_filenames": (catalog.parse_note_filenames, catalog.PARSE_NOTE_FILENAMES_SQL),
    "constraint_audit": (lookups.constraint_audit, lookups.CONSTRAINT_AUDIT_SQL),
    "cascade_delete": (lookups.cascade_delete, lookups.CASCADE_DELETE_SQL),
    "features_partitioned_write": (lookups.features_partitioned_write, lookups.FEATURES_PARTITIONED_WRITE_SQL),
    "clustered_write": (lookups.clustered_write, lookups.CLUSTERED_WRITE_SQL),
    "risk_histogram": (segments.risk_histogram, segments.RISK_HISTOGRAM_SQL),
    "age_histogram": (segments.age_histogram, segments.AGE_HISTOGRAM_SQL),
    "cluster_disease_crosstab": (segments.cluster_disease_crosstab, segments.CLUSTER_DISEASE_CROSSTAB_SQL),
    "cluster_balance": (segments.cluster_balance, segments.CLUSTER_BALANCE_SQL),
    "cluster_distribution_shape": (segments.cluster_distribution_shape, segments.CLUSTER_DISTRIBUTION_SHAPE_SQL),
    "age_risk_segments": (segments.age_risk_segments, segments.AGE_RISK_SEGMENTS_SQL),
    "cluster_highlights": (segments.cluster_highlights, segments.CLUSTER_HIGHLIGHTS_SQL),
    "department_cluster_counts": (segments.department_cluster_counts, segments.DEPARTMENT_CLUSTER_COUNTS_SQL),
    "department_risk_pivot": (segments.department_risk_pivot, segments.DEPARTMENT_RISK_PIVOT_SQL),
    "department_age_pivot": (segments.department_age_pivot, segments.DEPARTMENT_AGE_PIVOT_SQL),
    "department_risk_boxplot": (segments.department_risk_boxplot, segments.DEPARTMENT_RISK_BOXPLOT_SQL),
    "standardize_by_department": (segments.standardize_by_department, segments.STANDARDIZE_BY_DEPARTMENT_SQL),
    "ensure_customers": (catalog.ensure_customers, catalog.ENSURE_CUSTOMERS_SQL),
    "ensure_data_source": (catalog.ensure_data_source, catalog.ENSURE_DATA_SOURCE_SQL),
    "extraction_status_counts": (extraction.extraction_status_counts, extraction.EXTRACTION_STATUS_COUNTS_SQL),
    "stuck_notes": (extraction.stuck_notes, extraction.STUCK_NOTES_SQL),
}

TABLES = ("note_corpus", "note_files", "patient", "data_source", "health_record", "health_feature",
          "model_response", "insurance_account", "insurance_associate", "account_member",
          "insurance_contract", "contract_benefit", "segmentation_run", "segment_assignment")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(v):
    if isinstance(v, float):
        return repr(round(v, 3))
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return repr(v)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def _same(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    tables_dir = os.path.join(data_dir, scale)
    got = job(spark, tables_dir)
    expected = _duck(tables_dir).execute(sql)
    cols = [d[0] for d in expected.description]
    assert got.columns == cols
    left, right = _rows(got.collect()), _rows(expected.fetchall())
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert _same(a, b), (a, b)
