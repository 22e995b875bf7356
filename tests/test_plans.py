"""Physical-plan checks: no cross products, no row-at-a-time Python, Python only where JSON is parsed,
filters and column pruning pushed into the scans."""

import os

import pytest

from clinseg.plans import catalog, extraction, lookups, segments

READ_ONLY = {
    "corpus_scan": catalog.corpus_scan, "dedup_keep_first": catalog.dedup_keep_first,
    "note_file_listing": catalog.note_file_listing, "parse_note_filenames": catalog.parse_note_filenames,
    "catalog_records": catalog.catalog_records, "note_text_load": catalog.note_text_load,
    "drop_blank_notes": catalog.drop_blank_notes, "ingest_counts": catalog.ingest_counts,
    "parse_extraction": extraction.parse_extraction, "scalar_features": extraction.scalar_features,
    "symptom_features": extraction.symptom_features, "feature_rows": extraction.feature_rows,
    "extraction_contract_check": extraction.extraction_contract_check,
    "extraction_status_counts": extraction.extraction_status_counts, "stuck_notes": extraction.stuck_notes,
    "records_join_features": lookups.records_join_features,
    "records_left_join_features": lookups.records_left_join_features,
    "records_by_date_range": lookups.records_by_date_range, "records_by_key": lookups.records_by_key,
    "pending_notes": lookups.pending_notes, "pending_by_flag": lookups.pending_by_flag,
    "customer_records": lookups.customer_records, "related_rows": lookups.related_rows,
    "record_count_by_customer": lookups.record_count_by_customer,
    "feature_count_by_record": lookups.feature_count_by_record,
    "feature_matrix": segments.feature_matrix, "department_matrix": segments.department_matrix,
    "department_overview": segments.department_overview, "eligible_departments": segments.eligible_departments,
    "clean_matrix": segments.clean_matrix, "category_codes": segments.category_codes,
    "standardize": segments.standardize, "standardize_by_department": segments.standardize_by_department,
    "cluster_sizes": segments.cluster_sizes, "risk_histogram": segments.risk_histogram,
    "cluster_profile": segments.cluster_profile, "cluster_disease_crosstab": segments.cluster_disease_crosstab,
    "cluster_balance": segments.cluster_balance, "cluster_distribution_shape": segments.cluster_distribution_shape,
    "age_risk_segments": segments.age_risk_segments, "cluster_highlights": segments.cluster_highlights,
    "department_cluster_stats": segments.department_cluster_stats,
    "department_cluster_counts": segments.department_cluster_counts,
    "department_risk_boxplot": segments.department_risk_boxplot, "department_summary": segments.department_summary,
}

PARSES_JSON = {"note_text_load", "drop_blank_notes", "parse_extraction", "scalar_features", "symptom_features",
               "feature_rows", "extraction_contract_check", "extraction_status_counts", "stuck_notes"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_plan_shape(spark, data_dir, name):
    plan = _plan(READ_ONLY[name](spark, os.path.join(data_dir, "sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert ("ArrowEvalPython" in plan) == (name in PARSES_JSON)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    plan = _plan(lookups.records_by_date_range(spark, sf).select("health_data_id"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "collection_date" in scan and "GreaterThanOrEqual(collection_date" in scan
    plan = _plan(segments.feature_matrix(spark, sf))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    feature_scan = [s for s in scans if "health_feature" in s][0]
    assert "feature_type" not in feature_scan.split("Batched")[0]
    assert "created_timestamp" not in feature_scan.split("Batched")[0]
