"""The stored summary of each customer, kept current without reading all features again."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.operators import matrix as mx
from clinseg.session import cut_lineage, new_work_dir
from clinseg.sources.sinks import write_table
from clinseg.sources.tables import Tables


def store_summary(records: DataFrame, features: DataFrame, path: str) -> DataFrame:
    """Write the sums behind every customer's summary to ``path``, from all ``features``."""
    return write_table(mx.summary_sums(records, features), path)


def refresh_summary(stored: DataFrame, records: DataFrame, new_features: DataFrame, path: str) -> DataFrame:
    """Add ``new_features`` to the ``stored`` sums, write the result to ``path`` and return the customers that this touched.

    ``customer_id, new_rows, old_risk`` and the summary after the refresh.  Only new rows and stored sums are read; features that
    were stored before mustn't come again.  Those of unknown records are ignored.  ``path`` is another folder than that of ``stored``, which
    stays as it is.
    """
    new = cut_lineage(mx.summary_sums(records, new_features, how="inner"))
    refreshed = write_table(mx.merged_sums(stored, new), path)
    before = mx.summary_of(stored).select("customer_id", F.col("avg_risk_score").alias("old_risk"))
    touched = new.select("customer_id", F.col("rows").alias("new_rows"))
    return touched.join(before, "customer_id", "left").join(mx.summary_of(refreshed), "customer_id").select(
        "customer_id", "new_rows", "old_risk", "symptom_count", "avg_risk_score", "last_update")


def patient_summary_refresh(spark: SparkSession, tables_dir: str, since: _dt.datetime = _dt.datetime(2024, 12, 1),
                            folder: str | None = None) -> DataFrame:
    """Store the summary as it was before ``since``, bring in the features from then on, and return the customers touched.

    The sums before and after stand in ``folder`` as ``before`` and ``after``.
    """
    folder = folder or new_work_dir(spark, "patient_summary_refresh")
    t = Tables(spark, tables_dir)
    late = F.col("created_timestamp") >= F.lit(since).cast("timestamp_ntz")
    stored = store_summary(t.health_record, t.health_feature.filter(~late), f"{folder}/before")
    return refresh_summary(stored, t.health_record, t.health_feature.filter(late), f"{folder}/after")


# Reference SQL (DuckDB dialect, tables as views named after them); tests compare the job with it.
PATIENT_SUMMARY_REFRESH_SQL = r"""
WITH f AS (SELECT customer_id, feature_type, created_timestamp AS created,
                  CASE WHEN feature_type = 'risk' AND regexp_full_match(feature_value, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*')
                       THEN try_cast(trim(feature_value) AS DOUBLE) END AS risk
           FROM health_record JOIN health_feature USING (health_data_id))
SELECT customer_id, count(*) FILTER (WHERE created >= TIMESTAMP '2024-12-01') AS new_rows,
       avg(risk) FILTER (WHERE created < TIMESTAMP '2024-12-01') AS old_risk,
       count(*) FILTER (WHERE feature_type = 'symptom') AS symptom_count, avg(risk) AS avg_risk_score, max(created) AS last_update
FROM f GROUP BY customer_id HAVING new_rows > 0
"""
