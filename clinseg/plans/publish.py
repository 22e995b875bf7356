"""Publishing a run's report tables, and the whole segmentation-and-reporting run."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinseg.operators import labels as lb
from clinseg.operators.extraction import failed_notes
from clinseg.operators.kmeans import kmeans
from clinseg.operators.lookups import pending_notes
from clinseg.operators import matrix as mx
from clinseg.operators import preprocess as pp
from clinseg.operators import reports as rp
from clinseg.session import cut_lineage, new_work_dir, now_ts
from clinseg.sources.sinks import write_table
from clinseg.sources.tables import Tables

_LOG = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def report_tables(labelled: DataFrame, dept_labelled: DataFrame) -> dict:
    """The twelve chart tables of one run, from the overall and department labelled sets."""
    dept_stats = rp.department_cluster_stats(dept_labelled)
    return {
        "cluster_sizes": rp.cluster_sizes(labelled),
        "age_risk_points": rp.age_risk_points(labelled),
        "risk_histogram": rp.risk_histogram(labelled),
        "age_histogram": rp.age_histogram(labelled),
        "cluster_profile": rp.cluster_profile(labelled),
        "cluster_disease_crosstab": rp.cluster_disease_crosstab(labelled),
        "department_cluster_stats": dept_stats,
        "department_cluster_counts": rp.department_cluster_counts(dept_labelled),
        "department_risk_pivot": rp.department_risk_pivot(dept_labelled),
        "department_age_pivot": rp.department_age_pivot(dept_labelled),
        "department_risk_boxplot": rp.department_risk_boxplot(dept_labelled),
        "department_summary": rp.department_summary(dept_stats),
    }


def publish(spark: SparkSession, tables: dict, prefix: str, run_at: _dt.datetime | None = None) -> DataFrame:
    """Write each table under ``prefix/YYYY-MM-DD/HHMMSS/<report>`` and return the manifest.

    Only the current run's folder is overwritten; a failing report is counted
    and recorded, and the others are still written.
    """
    run_at = run_at or now_ts()
    folder = f"{prefix.rstrip('/')}/{run_at:%Y-%m-%d}/{run_at:%H%M%S}"
    rows = []
    for name, df in tables.items():
        path = f"{folder}/{name}"
        try:
            written = write_table(df, path, mode="overwrite")
            rows.append((name, path, written.count(), True, None))
        except Exception as exc:  # record the failure, keep publishing the other reports
            rows.append((name, path, 0, False, f"{type(exc).__name__}: {exc}"))
    failed = [(name, error) for name, _, _, ok, error in rows if not ok]
    for name, error in failed:
        _LOG.error("report %s failed: %s", name, error)
    _LOG.info("published %d reports to %s, %d failed", len(rows) - len(failed), folder, len(failed))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def publish_reports(spark: SparkSession, tables_dir: str, prefix: str | None = None,
                    run_at: _dt.datetime | None = None) -> DataFrame:
    """Publish the report tables built from the labels stored in the catalog."""
    t = Tables(spark, tables_dir)
    records, features = t.health_record, t.health_feature
    labelled = cut_lineage(rp.labelled_set(pp.clean_matrix(mx.feature_matrix(records, features)), records))
    dm = cut_lineage(mx.department_matrix(records, features))
    dept = cut_lineage(rp.department_labelled_set(dm, mx.eligible_departments(dm), records))
    prefix = prefix or new_work_dir(spark, "publish_reports") + "/reports"
    return publish(spark, report_tables(labelled, dept), prefix, run_at).drop("error")


def stuck_notes_report(spark: SparkSession, tables_dir: str, prefix: str | None = None, run_at: _dt.datetime | None = None) -> DataFrame:
    """Publish the pending notes that failed every extraction attempt, and return the table as it was stored."""
    t = Tables(spark, tables_dir)
    notes = failed_notes(pending_notes(t.health_record, t.health_feature), t.health_record, t.model_response)
    prefix = prefix or new_work_dir(spark, "stuck_notes_report") + "/reports"
    report = publish(spark, {"stuck_notes": notes}, prefix, run_at).first()
    if not report.ok:
        raise RuntimeError(f"stuck_notes wasn't published: {report.error}")
    return spark.read.parquet(report.path)


def run_analytics(spark: SparkSession, tables_dir: str, prefix: str | None = None,
                  run_at: _dt.datetime | None = None) -> DataFrame:
    """The whole run: overall segmentation with label write-back, per-department segmentation,
    all report tables and their publication.  Returns the publication manifest.

    The feature table is aggregated once; both the overall and the department
    matrices come from that one per-record table.
    """
    run_at = run_at or now_ts()
    t = Tables(spark, tables_dir)
    records, features = t.health_record, t.health_feature
    work = new_work_dir(spark, "run_analytics")

    measures = cut_lineage(mx.record_measures(records, features))
    z = cut_lineage(pp.standardized_matrix(mx.feature_matrix_of(measures)))
    labels = write_table(kmeans(z, lb.Z_COLUMNS).select("health_data_id", "cluster"),
                         f"{work}/labels")
    write_table(lb.assignments(labels, run_at), f"{work}/assignments")
    snapshot = write_table(lb.apply_cluster_labels(records, labels), f"{work}/health_record")
    labelled = cut_lineage(rp.labelled_set(z.select("health_data_id", "age", "risk_score", "gender_encoded",
                                                    "disease_category"), snapshot))

    dz = lb.standardized_department_matrix(mx.department_matrix_of(measures))
    dept = cut_lineage(kmeans(dz, lb.Z_COLUMNS, by=["medical_department"]).select(
        "health_data_id", F.col("medical_department").alias("department"), "age", "risk_score", "cluster"))
    write_table(lb.assignments(dept.withColumnRenamed("department", "medical_department"), run_at,
                               scope="department"), f"{work}/department_assignments")
    return publish(spark, report_tables(labelled, dept), prefix or f"{work}/reports", run_at)
