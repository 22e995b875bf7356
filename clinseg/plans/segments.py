"""Segmentation and report jobs over a folder of catalog tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the ones
that write (label write-back, summary refresh) put their tables in a new work
folder under the shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.operators import labels as lb
from clinseg.operators import matrix as mx
from clinseg.operators import preprocess as pp
from clinseg.operators import reports as rp
from clinseg.session import cut_lineage, new_work_dir, now_ts
from clinseg.sources.sinks import write_table
from clinseg.sources.tables import Tables


def _rf(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.health_record, t.health_feature


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.feature_matrix(*_rf(spark, tables_dir))


def department_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.department_matrix(*_rf(spark, tables_dir))


def eligible_departments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return mx.eligible_departments(department_matrix(spark, tables_dir), k)


def department_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mx.department_overview(department_matrix(spark, tables_dir))


def patient_symptom_summary(spark: SparkSession, tables_dir: str, risk_type: str = "risk",
                            target: str | None = None) -> DataFrame:
    """Refresh the per-customer summary table (overwrite) and return it."""
    summary = mx.patient_symptom_summary(*_rf(spark, tables_dir), risk_type=risk_type)
    target = target or new_work_dir(spark, "patient_symptom_summary") + "/patient_symptom_summary"
    return write_table(summary, target, mode="overwrite")


def clean_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pp.clean_matrix(feature_matrix(spark, tables_dir))


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pp.category_codes(clean_matrix(spark, tables_dir)).select(
        "health_data_id", "disease_category", "department_encoded")


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.standardized_records(*_rf(spark, tables_dir)).select("health_data_id", *lb.Z_COLUMNS)


def standardize_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lb.standardized_departments(*_rf(spark, tables_dir)).select(
        "medical_department", "health_data_id", "department_encoded", *lb.Z_COLUMNS)


def kmeans_segments(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    return lb.segment_records(*_rf(spark, tables_dir), k=k, seed=seed).select("health_data_id", "cluster")


def kmeans_by_department(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    return lb.segment_departments(*_rf(spark, tables_dir), k=k, seed=seed).select(
        "medical_department", "health_data_id", "cluster")


def _write_labels(spark, records, labels, job, run_ts, scope):
    out = new_work_dir(spark, job)
    labels = write_table(labels, f"{out}/labels")
    write_table(lb.assignments(labels, run_ts or now_ts(), scope=scope), f"{out}/assignments")
    return write_table(lb.apply_cluster_labels(records, labels), f"{out}/health_record"), labels


def apply_cluster_labels(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Cluster all records, write the new catalog snapshot and the assignments table."""
    records, features = _rf(spark, tables_dir)
    labels = lb.segment_records(records, features).select("health_data_id", "cluster")
    snapshot, _ = _write_labels(spark, records, labels, "apply_cluster_labels", run_ts, "overall")
    return snapshot


def segment_records(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Overall segmentation job with label write-back."""
    records, features = _rf(spark, tables_dir)
    seg = lb.segment_records(records, features).select(
        "health_data_id", "age", "risk_score", "gender_encoded", "department_encoded", *lb.Z_COLUMNS, "cluster")
    _, written = _write_labels(spark, records, seg, "segment_records", run_ts, "overall")
    return written.select("health_data_id", "age", "risk_score", "gender_encoded", "department_encoded", "cluster")


def segment_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-department segmentation, with its per-segment statistics written beside the labels."""
    records, features = _rf(spark, tables_dir)
    seg = lb.segment_departments(records, features).select(
        "health_data_id", F.col("medical_department").alias("department"), "age", "risk_score", "cluster")
    out = new_work_dir(spark, "segment_departments")
    seg = write_table(seg, f"{out}/labels")
    write_table(rp.department_cluster_stats(seg), f"{out}/department_cluster_stats")
    return seg


# Reports over the labels stored in the catalog.

def labelled_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled set, for reports that read it a single time."""
    records, features = _rf(spark, tables_dir)
    return rp.labelled_set(pp.clean_matrix(mx.feature_matrix(records, features)), records)


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled set, cut from its lineage: reports read it several times (bounds, bins, grid),
    and each read would otherwise aggregate the feature table again."""
    return cut_lineage(labelled_once(spark, tables_dir))


def department_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department labelled set, cut from its lineage for the same reason."""
    records, features = _rf(spark, tables_dir)
    dm = cut_lineage(mx.department_matrix(records, features))
    return cut_lineage(rp.department_labelled_set(dm, mx.eligible_departments(dm), records))


def cluster_sizes(spark, tables_dir):
    return rp.cluster_sizes(labelled(spark, tables_dir))


def age_risk_points(spark, tables_dir):
    return rp.age_risk_points(labelled_once(spark, tables_dir))


def risk_histogram(spark, tables_dir):
    return rp.risk_histogram(labelled(spark, tables_dir))


def age_histogram(spark, tables_dir):
    return rp.age_histogram(labelled(spark, tables_dir))


def cluster_profile(spark, tables_dir):
    return rp.cluster_profile(labelled_once(spark, tables_dir))


def cluster_disease_crosstab(spark, tables_dir):
    return rp.cluster_disease_crosstab(labelled(spark, tables_dir))


def cluster_distribution_shape(spark, tables_dir):
    return rp.cluster_distribution_shape(labelled_once(spark, tables_dir))


def age_risk_segments(spark, tables_dir):
    return rp.age_risk_segments(labelled(spark, tables_dir))


def department_cluster_stats(spark, tables_dir):
    return rp.department_cluster_stats(department_labelled(spark, tables_dir))


def department_cluster_counts(spark, tables_dir):
    return rp.department_cluster_counts(department_labelled(spark, tables_dir))


def department_risk_pivot(spark, tables_dir):
    return rp.department_risk_pivot(department_labelled(spark, tables_dir))


def department_age_pivot(spark, tables_dir):
    return rp.department_age_pivot(department_labelled(spark, tables_dir))


def department_risk_boxplot(spark, tables_dir):
    return rp.department_risk_boxplot(department_labelled(spark, tables_dir))


def department_summary(spark, tables_dir):
    return rp.department_summary(department_cluster_stats(spark, tables_dir))


def cluster_balance(spark, tables_dir):
    return rp.cluster_balance(cluster_sizes(spark, tables_dir), department_cluster_stats(spark, tables_dir))


def cluster_highlights(spark, tables_dir):
    return rp.cluster_highlights(cluster_disease_crosstab(spark, tables_dir), department_cluster_stats(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables as views named after them) stating what
# the matrix and report jobs return; tests compare the jobs with it.
_DECIMAL = "'[0-9]+[.]?[0-9]*'"

FEATURE_MATRIX_SQL = f"""
SELECT f.health_data_id,
       max(CASE WHEN f.feature_name = 'age' AND regexp_full_match(f.feature_value, {_DECIMAL})
                THEN CAST(f.feature_value AS DOUBLE) END) AS age,
       max(CASE WHEN f.feature_name = 'risk_score' AND regexp_full_match(f.feature_value, {_DECIMAL})
                THEN CAST(f.feature_value AS DOUBLE) END) AS risk_score,
       CAST(max(CASE WHEN f.feature_name = 'gender' THEN
                CASE WHEN lower(f.feature_value) = 'male' THEN 1
                     WHEN lower(f.feature_value) = 'female' THEN 0 ELSE -1 END END) AS INTEGER) AS gender_encoded,
       any_value(r.disease_category) AS disease_category
FROM health_feature f JOIN health_record r ON r.health_data_id = f.health_data_id
GROUP BY f.health_data_id
"""

DEPARTMENT_MATRIX_SQL = f"""
SELECT f.health_data_id,
       max(CASE WHEN f.feature_name = 'age' AND regexp_full_match(f.feature_value, {_DECIMAL})
                THEN CAST(f.feature_value AS DOUBLE) END) AS age,
       max(CASE WHEN f.feature_name = 'risk_score' AND regexp_full_match(f.feature_value, {_DECIMAL})
                THEN CAST(f.feature_value AS DOUBLE) END) AS risk_score,
       CAST(max(CASE WHEN f.feature_name = 'gender' THEN
                CASE WHEN lower(f.feature_value) = 'male' THEN 1
                     WHEN lower(f.feature_value) = 'female' THEN 0 ELSE -1 END END) AS INTEGER) AS gender_encoded,
       max(CASE WHEN f.feature_name = 'medical_department' THEN f.feature_value END) AS medical_department,
       any_value(r.disease_category) AS disease_category
FROM health_feature f JOIN health_record r ON r.health_data_id = f.health_data_id
WHERE f.feature_name IN ('age', 'risk_score', 'gender', 'medical_department')
GROUP BY f.health_data_id
HAVING count(CASE WHEN f.feature_name = 'medical_department' THEN 1 END) > 0
"""

ELIGIBLE_DEPARTMENTS_SQL = f"""
SELECT medical_department, count(*) AS rows,
       count(CASE WHEN age IS NOT NULL AND risk_score IS NOT NULL THEN 1 END) AS complete
FROM ({DEPARTMENT_MATRIX_SQL}) m WHERE medical_department IS NOT NULL
GROUP BY medical_department
HAVING count(*) >= 4 AND count(CASE WHEN age IS NOT NULL AND risk_score IS NOT NULL THEN 1 END) >= 4
"""

DEPARTMENT_OVERVIEW_SQL = f"""
SELECT medical_department, count(*) AS n, avg(age) AS avg_age, avg(risk_score) AS avg_risk
FROM ({DEPARTMENT_MATRIX_SQL}) m WHERE age IS NOT NULL AND risk_score IS NOT NULL
GROUP BY medical_department
"""

CLEAN_MATRIX_SQL = f"""
SELECT health_data_id, age, risk_score, coalesce(gender_encoded, -1) AS gender_encoded,
       coalesce(disease_category, 'Unknown') AS disease_category
FROM ({FEATURE_MATRIX_SQL}) m WHERE age IS NOT NULL AND risk_score IS NOT NULL
"""

CATEGORY_CODES_SQL = f"""
SELECT health_data_id, disease_category,
       CAST(dense_rank() OVER (ORDER BY disease_category COLLATE "binary") - 1 AS INTEGER) AS department_encoded
FROM ({CLEAN_MATRIX_SQL}) c
"""

STANDARDIZE_SQL = f"""
WITH c AS (
  SELECT health_data_id, age, risk_score, gender_encoded,
         dense_rank() OVER (ORDER BY disease_category COLLATE "binary") - 1 AS department_encoded
  FROM ({CLEAN_MATRIX_SQL}) m),
s AS (SELECT avg(age) ma, stddev_pop(age) sa, avg(risk_score) mr, stddev_pop(risk_score) sr,
             avg(gender_encoded) mg, stddev_pop(gender_encoded) sg,
             avg(department_encoded) md, stddev_pop(department_encoded) sd FROM c)
SELECT health_data_id,
       CASE WHEN sa = 0 THEN 0.0 ELSE (age - ma) / sa END AS z_age,
       CASE WHEN sr = 0 THEN 0.0 ELSE (risk_score - mr) / sr END AS z_risk,
       CASE WHEN sg = 0 THEN 0.0 ELSE (gender_encoded - mg) / sg END AS z_gender,
       CASE WHEN sd = 0 THEN 0.0 ELSE (department_encoded - md) / sd END AS z_department
FROM c, s
"""

_LABELLED_SQL = f"""
SELECT c.*, CAST(r.data_quality_score AS INTEGER) AS cluster
FROM ({CLEAN_MATRIX_SQL}) c JOIN health_record r ON r.health_data_id = c.health_data_id
WHERE r.annotation_status = 'CLUSTERED' AND r.data_quality_score IS NOT NULL
"""

CLUSTER_SIZES_SQL = f"SELECT cluster, count(*) AS n FROM ({_LABELLED_SQL}) l GROUP BY cluster"

AGE_RISK_POINTS_SQL = f"""
SELECT cluster, age, risk_score, count(*) AS n FROM ({_LABELLED_SQL}) l GROUP BY cluster, age, risk_score
"""

def _round(expr: str, digits: int) -> str:
    scale = float(10 ** digits)
    return f"(round_even(round(({expr}), 9) * {scale}, 0) / {scale})"


CLUSTER_PROFILE_SQL = f"""
SELECT cluster, {_round("avg(age)", 2)} AS avg_age, {_round("stddev_samp(age)", 2)} AS std_age,
       {_round("avg(risk_score)", 2)} AS avg_risk, {_round("stddev_samp(risk_score)", 2)} AS std_risk,
       {_round("avg(gender_encoded)", 2)} AS avg_gender
FROM ({_LABELLED_SQL}) l GROUP BY cluster
"""

_DEPARTMENT_LABELLED_SQL = f"""
SELECT m.medical_department AS department, m.age, m.risk_score, CAST(r.data_quality_score AS INTEGER) AS cluster
FROM ({DEPARTMENT_MATRIX_SQL}) m
JOIN health_record r ON r.health_data_id = m.health_data_id
WHERE m.age IS NOT NULL AND m.risk_score IS NOT NULL
  AND m.medical_department IN (SELECT medical_department FROM ({ELIGIBLE_DEPARTMENTS_SQL}) e)
  AND r.annotation_status = 'CLUSTERED' AND r.data_quality_score IS NOT NULL
"""

DEPARTMENT_CLUSTER_STATS_SQL = f"""
SELECT department, cluster, count(*) AS count, avg(age) AS avg_age, avg(risk_score) AS avg_risk,
       stddev_samp(age) AS std_age, stddev_samp(risk_score) AS std_risk
FROM ({_DEPARTMENT_LABELLED_SQL}) d GROUP BY department, cluster
"""

DEPARTMENT_SUMMARY_SQL = f"""
SELECT department, sum(count) AS n, {_round("avg(avg_risk)", 2)} AS avg_risk, {_round("avg(avg_age)", 2)} AS avg_age
FROM ({DEPARTMENT_CLUSTER_STATS_SQL}) s GROUP BY department
"""

PATIENT_SYMPTOM_SUMMARY_SQL = """
SELECT r.customer_id,
       count(CASE WHEN f.feature_type = 'symptom' THEN 1 END) AS symptom_count,
       avg(CASE WHEN f.feature_type = 'risk'
                 AND regexp_full_match(f.feature_value, '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*')
                THEN CAST(trim(f.feature_value) AS DOUBLE) END) AS avg_risk_score,
       max(f.created_timestamp) AS last_update
FROM health_record r LEFT JOIN health_feature f ON f.health_data_id = r.health_data_id
GROUP BY r.customer_id
"""


def _histogram_sql(value: str) -> str:
    return f"""
WITH l AS ({_LABELLED_SQL}),
b AS (SELECT cluster,
             CASE WHEN min({value}) = max({value}) THEN min({value}) - 0.5 ELSE min({value}) END AS lo,
             CASE WHEN min({value}) = max({value}) THEN max({value}) + 0.5 ELSE max({value}) END AS hi
      FROM l GROUP BY cluster),
w AS (SELECT cluster, lo, (hi - lo) / 20.0 AS w FROM b),
c AS (SELECT l.cluster, least(CAST(floor((l.{value} - w.lo) / w.w) AS INTEGER) + 1, 20) AS bin, count(*) AS n
      FROM l JOIN w ON l.cluster = w.cluster GROUP BY ALL),
g AS (SELECT cluster, lo, w, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM w)
SELECT g.cluster, g.bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON c.cluster = g.cluster AND c.bin = g.bin
"""


RISK_HISTOGRAM_SQL = _histogram_sql("risk_score")
AGE_HISTOGRAM_SQL = _histogram_sql("age")

CLUSTER_DISEASE_CROSSTAB_SQL = f"""
WITH l AS ({_LABELLED_SQL})
SELECT cl.cluster, ca.disease_category,
       (SELECT count(*) FROM l WHERE l.cluster = cl.cluster AND l.disease_category = ca.disease_category) AS n
FROM (SELECT DISTINCT cluster FROM l) cl CROSS JOIN (SELECT DISTINCT disease_category FROM l) ca
"""

CLUSTER_BALANCE_SQL = f"""
WITH s AS (
  SELECT 'overall' AS scope, cluster, count(*) AS n FROM ({_LABELLED_SQL}) l GROUP BY cluster
  UNION ALL
  SELECT department AS scope, cluster, count AS n FROM ({DEPARTMENT_CLUSTER_STATS_SQL}) d)
SELECT scope, cluster, n, n / sum(n) OVER (PARTITION BY scope) AS share,
       max(n) OVER (PARTITION BY scope) / min(n) OVER (PARTITION BY scope) AS ratio
FROM s
"""

CLUSTER_DISTRIBUTION_SHAPE_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
m AS (SELECT cluster, avg(risk_score) AS mu FROM l GROUP BY cluster),
k AS (SELECT l.cluster, l.age, l.risk_score, l.risk_score - m.mu AS d FROM l JOIN m ON l.cluster = m.cluster)
SELECT cluster, min(risk_score) AS risk_min, max(risk_score) AS risk_max, max(risk_score) - min(risk_score) AS risk_range,
       CASE WHEN avg(d * d) = 0 THEN NULL ELSE avg(d * d * d) / pow(avg(d * d), 1.5) END AS risk_skewness,
       CASE WHEN avg(d * d) = 0 THEN NULL ELSE avg(d * d * d * d) / pow(avg(d * d), 2) - 3 END AS risk_kurtosis,
       max(age) - min(age) AS age_range
FROM k GROUP BY cluster
"""

AGE_RISK_SEGMENTS_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
m AS (SELECT avg(age) AS ma, avg(risk_score) AS mr, count(*) AS n,
             CASE WHEN var_pop(age) = 0 OR var_pop(risk_score) = 0 THEN NULL ELSE corr(age, risk_score) END AS r
      FROM l),
q AS (SELECT
        count(*) FILTER (WHERE age >= ma AND risk_score >= mr) AS hh,
        count(*) FILTER (WHERE age >= ma AND risk_score < mr) AS hl,
        count(*) FILTER (WHERE age < ma AND risk_score >= mr) AS lh,
        count(*) FILTER (WHERE age < ma AND risk_score < mr) AS ll,
        count(*) FILTER (WHERE age < 20) AS b0,
        count(*) FILTER (WHERE age >= 20 AND age < 40) AS b1,
        count(*) FILTER (WHERE age >= 40 AND age < 60) AS b2,
        count(*) FILTER (WHERE age >= 60) AS b3
      FROM l, m)
SELECT 'correlation' AS kind, 'age_risk' AS segment, n, r AS value FROM m
UNION ALL SELECT 'quadrant', 'high_age_high_risk', hh, NULL FROM q
UNION ALL SELECT 'quadrant', 'high_age_low_risk', hl, NULL FROM q
UNION ALL SELECT 'quadrant', 'low_age_high_risk', lh, NULL FROM q
UNION ALL SELECT 'quadrant', 'low_age_low_risk', ll, NULL FROM q
UNION ALL SELECT 'age_band', 'under_20', b0, NULL FROM q
UNION ALL SELECT 'age_band', '20_40', b1, NULL FROM q
UNION ALL SELECT 'age_band', '40_60', b2, NULL FROM q
UNION ALL SELECT 'age_band', '60_plus', b3, NULL FROM q
"""

CLUSTER_HIGHLIGHTS_SQL = f"""
WITH x AS ({CLUSTER_DISEASE_CROSSTAB_SQL}), d AS ({DEPARTMENT_CLUSTER_STATS_SQL})
SELECT 'dominant_category' AS kind, CAST(cluster AS VARCHAR) AS grp, disease_category AS value, n
FROM (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, disease_category) AS rn FROM x) t WHERE rn = 1
UNION ALL
SELECT 'category_count', CAST(cluster AS VARCHAR), NULL, count(*) FILTER (WHERE n > 0) FROM x GROUP BY cluster
UNION ALL
SELECT 'highest_risk_pair', department, CAST(cluster AS VARCHAR), count
FROM (SELECT *, row_number() OVER (ORDER BY avg_risk DESC, department, cluster) AS rn FROM d) t WHERE rn = 1
UNION ALL
SELECT 'lowest_risk_pair', department, CAST(cluster AS VARCHAR), count
FROM (SELECT *, row_number() OVER (ORDER BY avg_risk ASC, department, cluster) AS rn FROM d) t WHERE rn = 1
"""


def _department_grid_sql(measure: str, name: str) -> str:
    return f"""
WITH d AS ({_DEPARTMENT_LABELLED_SQL})
SELECT g.department, g.cluster,
       (SELECT {measure} FROM d WHERE d.department = g.department AND d.cluster = g.cluster) AS {name}
FROM (SELECT department, CAST(c AS INTEGER) AS cluster
      FROM (SELECT DISTINCT department FROM d) x CROSS JOIN (SELECT unnest([0, 1, 2, 3]) AS c) y) g
"""


DEPARTMENT_CLUSTER_COUNTS_SQL = _department_grid_sql("nullif(count(*), 0)", "n")
DEPARTMENT_RISK_PIVOT_SQL = _department_grid_sql(_round("avg(risk_score)", 3), "avg_risk")
DEPARTMENT_AGE_PIVOT_SQL = _department_grid_sql(_round("avg(age)", 1), "avg_age")

DEPARTMENT_RISK_BOXPLOT_SQL = f"""
WITH d AS ({_DEPARTMENT_LABELLED_SQL}),
q AS (SELECT department, cluster, quantile_cont(risk_score, 0.25) AS q1, quantile_cont(risk_score, 0.5) AS median,
             quantile_cont(risk_score, 0.75) AS q3
      FROM d GROUP BY department, cluster)
SELECT q.department, q.cluster, q.q1, q.median, q.q3,
       min(d.risk_score) FILTER (WHERE d.risk_score >= q.q1 - 1.5 * (q.q3 - q.q1)
                                   AND d.risk_score <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(d.risk_score) FILTER (WHERE d.risk_score >= q.q1 - 1.5 * (q.q3 - q.q1)
                                   AND d.risk_score <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
       count(*) FILTER (WHERE d.risk_score < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR d.risk_score > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers,
       count(*) AS n
FROM d JOIN q ON d.department = q.department AND d.cluster = q.cluster
GROUP BY q.department, q.cluster, q.q1, q.median, q.q3
"""

STANDARDIZE_BY_DEPARTMENT_SQL = f"""
WITH c AS (
  SELECT medical_department, health_data_id, age, risk_score, coalesce(gender_encoded, -1) AS gender_encoded,
         coalesce(disease_category, 'Unknown') AS disease_category
  FROM ({DEPARTMENT_MATRIX_SQL}) m
  WHERE age IS NOT NULL AND risk_score IS NOT NULL
    AND medical_department IN (SELECT medical_department FROM ({ELIGIBLE_DEPARTMENTS_SQL}) e)),
d AS (SELECT *, dense_rank() OVER (PARTITION BY medical_department ORDER BY disease_category) - 1 AS department_encoded
      FROM c),
s AS (SELECT medical_department, avg(age) ma, stddev_pop(age) sa, avg(risk_score) mr, stddev_pop(risk_score) sr,
             avg(gender_encoded) mg, stddev_pop(gender_encoded) sg, avg(department_encoded) md,
             stddev_pop(department_encoded) sd
      FROM d GROUP BY medical_department)
SELECT d.medical_department, d.health_data_id, CAST(d.department_encoded AS INTEGER) AS department_encoded,
       CASE WHEN sa = 0 THEN 0.0 ELSE (age - ma) / sa END AS z_age,
       CASE WHEN sr = 0 THEN 0.0 ELSE (risk_score - mr) / sr END AS z_risk,
       CASE WHEN sg = 0 THEN 0.0 ELSE (gender_encoded - mg) / sg END AS z_gender,
       CASE WHEN sd = 0 THEN 0.0 ELSE (department_encoded - md) / sd END AS z_department
FROM d JOIN s ON d.medical_department = s.medical_department
"""
