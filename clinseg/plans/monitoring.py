"""Jobs that watch the landing folder, the model, the segments and the customers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinseg.operators import labels as lb
from clinseg.operators import trends as tr
from clinseg.operators import underwriting as uw
from clinseg.operators.extraction import parse_extraction
from clinseg.operators.ingest import note_file_listing
from clinseg.operators.matrix import feature_matrix
from clinseg.plans.segments import (
    CLEAN_MATRIX_SQL, FEATURE_MATRIX_SQL, STANDARDIZE_BY_DEPARTMENT_SQL, STANDARDIZE_SQL, clean_matrix,
)
from clinseg.sources.tables import Tables


def landing_catalog_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note files without a record, note records without a file, and files whose size changed since they were catalogued.

    ``finding`` is not_catalogued, file_missing or resized.  A record without a size counts as empty.
    """
    t = Tables(spark, tables_dir)
    files = note_file_listing(t.note_files).select("path", (F.col("length") / 1024.0).alias("file_kb"))
    records = t.health_record.select("health_data_id", "data_type", F.col("file_path").alias("record_path"), F.col("file_size_kb").alias("catalog_kb"))
    note = F.col("data_type") == "clinical_note"
    finding = (
        F.when(F.col("health_data_id").isNull(), "not_catalogued")
        .when(note & F.col("path").isNull(), "file_missing")
        .when(note & (F.col("file_kb") != F.coalesce("catalog_kb", F.lit(0.0))), "resized")
    )
    both = files.join(records, F.col("path") == F.col("record_path"), "full").withColumn("finding", finding)
    return both.filter("finding is not null").select("finding", F.coalesce("path", "record_path").alias("path"), "health_data_id", "file_kb", "catalog_kb")


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records moved from which segment to which between neighbouring segmentation runs.

    Of the labels that a run gave a record over all records, the last one counts.  ``from_cluster`` is null for records
    that only the later run labelled, ``to_cluster`` for those that only the earlier one did.  ``share`` is that of the
    earlier segment's records.
    """
    t = Tables(spark, tables_dir)
    given = t.segment_assignment.filter("scope = 'overall'")
    labels = given.groupBy("run_id", "health_data_id").agg(F.max_by("cluster", "assignment_id").alias("cluster"))
    # one row for each run that gave labels
    order = Window.orderBy("started_at", "run_id")
    runs = t.segmentation_run.join(given.select("run_id").distinct(), "run_id", "left_semi").select(
        F.col("run_id").alias("from_run"), F.lead("run_id").over(order).alias("to_run")).filter("to_run is not null")
    earlier = runs.join(labels, F.col("from_run") == F.col("run_id")).select("from_run", "to_run", "health_data_id", F.col("cluster").alias("from_cluster"))
    later = runs.join(labels, F.col("to_run") == F.col("run_id")).select("from_run", "to_run", "health_data_id", F.col("cluster").alias("to_cluster"))
    moves = earlier.join(later, ["from_run", "to_run", "health_data_id"], "full").groupBy("from_run", "to_run", "from_cluster", "to_cluster").agg(F.count("*").alias("n"))
    whole = F.sum("n").over(Window.partitionBy("from_run", "to_run", "from_cluster"))
    return moves.withColumn("share", F.when(F.col("from_cluster").isNotNull(), F.col("n") / whole))


def customer_risk_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each insured customer's contracts, premiums and benefits beside the mean age and risk found in their notes.

    Each side is summed per customer before they meet, so that neither multiplies the other.
    """
    t = Tables(spark, tables_dir)
    contracts = t.insurance_contract.select("contract_id", "customer_id", "premium_amount").distinct()
    benefits = t.contract_benefit.groupBy("contract_id").agg(F.sum("benefit_amount").alias("benefit"))
    insured = contracts.join(benefits, "contract_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("contracts"), F.sum("premium_amount").alias("total_premium"), F.sum("benefit").alias("total_benefit"))
    notes = t.health_record.select("health_data_id", "customer_id").join(clean_matrix(spark, tables_dir), "health_data_id")
    found = notes.groupBy("customer_id").agg(F.count("*").alias("records"), F.avg("age").alias("avg_age"), F.avg("risk_score").alias("avg_risk"))
    return insured.join(found, "customer_id", "left").select(
        "customer_id", "contracts", "total_premium", "total_benefit", F.coalesce("records", F.lit(0)).alias("records"), "avg_age", "avg_risk")


def model_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a new model version answers like an old one, to judge a change before adopting it."""
    return tr.model_version_comparison(parse_extraction(Tables(spark, tables_dir).model_response))


def patient_risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose notes show a risk on several dates, with its change by year."""
    t = Tables(spark, tables_dir)
    risks = feature_matrix(t.health_record, t.health_feature).select("health_data_id", "risk_score")
    return tr.patient_risk_trend(t.health_record.select("health_data_id", "customer_id", "collection_date").join(risks, "health_data_id"))


def segment_inertia(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tight the segments of past runs are on today's records, to compare runs and seeds."""
    t = Tables(spark, tables_dir)
    overall = lb.standardized_records(t.health_record, t.health_feature).withColumn("medical_department", F.lit(None).cast("string"))
    departments = lb.standardized_departments(t.health_record, t.health_feature)
    vectors = [rows.select(F.lit(scope).alias("scope"), "medical_department", "health_data_id", *lb.Z_COLUMNS)
               for scope, rows in (("overall", overall), ("department", departments))]
    return tr.segment_inertia(t.segment_assignment, t.segmentation_run, vectors[0].union(vectors[1]), lb.Z_COLUMNS)


def segment_new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A segment for each record that a past run has not labelled, without clustering anew."""
    t = Tables(spark, tables_dir)
    return tr.segment_new_records(t.segment_assignment, t.segmentation_run, lb.standardized_records(t.health_record, t.health_feature), lb.Z_COLUMNS)


def symptom_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which symptoms come together, and how high the risk is then."""
    t = Tables(spark, tables_dir)
    return tr.symptom_pairs(t.health_feature, feature_matrix(t.health_record, t.health_feature).select("health_data_id", "risk_score"))


def underwriting_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the customer's notes said when each contract was issued, so that pricing is judged without hindsight."""
    t = Tables(spark, tables_dir)
    notes = t.health_record.select("health_data_id", "customer_id", "collection_date").join(clean_matrix(spark, tables_dir), "health_data_id")
    return uw.underwriting_snapshot(t.insurance_contract, notes)


def risk_based_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts with the premium that the age and risk known at their issue speak for."""
    return uw.risk_based_premiums(Tables(spark, tables_dir).insurance_contract, underwriting_snapshot(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables as views named after them); tests compare the jobs with it.
LANDING_CATALOG_DIFF_SQL = """
WITH f AS (SELECT path, length / 1024.0 AS kb FROM note_files WHERE suffix(path, '.json')),
n AS (SELECT * FROM health_record WHERE data_type = 'clinical_note')
SELECT 'not_catalogued' AS finding, path, NULL AS health_data_id, CAST(kb AS DOUBLE) AS file_kb, NULL AS catalog_kb
FROM f WHERE NOT EXISTS (SELECT 1 FROM health_record r WHERE r.file_path = f.path)
UNION ALL SELECT 'file_missing', file_path, health_data_id, NULL, file_size_kb
FROM n WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.path = n.file_path)
UNION ALL SELECT 'resized', path, health_data_id, kb, file_size_kb
FROM n JOIN f ON f.path = n.file_path WHERE kb <> coalesce(file_size_kb, 0)
"""

SEGMENT_MIGRATION_SQL = """
WITH l AS (SELECT run_id, health_data_id, arg_max(cluster, assignment_id) AS cluster
           FROM segment_assignment WHERE scope = 'overall' GROUP BY ALL),
r AS (SELECT run_id AS a, lead(run_id) OVER (ORDER BY started_at, run_id) AS b
      FROM segmentation_run WHERE run_id IN (SELECT run_id FROM l)),
ids AS (SELECT DISTINCT a, b, health_data_id FROM r JOIN l ON l.run_id IN (a, b) WHERE b IS NOT NULL),
m AS (SELECT a AS from_run, b AS to_run, x.cluster AS from_cluster, y.cluster AS to_cluster, count(*) AS n
      FROM ids LEFT JOIN l x ON x.run_id = a AND x.health_data_id = ids.health_data_id
      LEFT JOIN l y ON y.run_id = b AND y.health_data_id = ids.health_data_id GROUP BY ALL)
SELECT *, CASE WHEN from_cluster IS NOT NULL
               THEN n / sum(n) OVER (PARTITION BY from_run, to_run, from_cluster) END AS share FROM m
"""

CUSTOMER_RISK_PREMIUMS_SQL = f"""
WITH c AS (SELECT DISTINCT contract_id, customer_id, premium_amount FROM insurance_contract)
SELECT customer_id, count(*) AS contracts, sum(premium_amount) AS total_premium,
       (SELECT sum(benefit_amount) FROM contract_benefit b JOIN c d USING (contract_id) WHERE d.customer_id = c.customer_id) AS total_benefit,
       (SELECT count(*) FROM health_record r JOIN ({CLEAN_MATRIX_SQL}) m USING (health_data_id) WHERE r.customer_id = c.customer_id) AS records,
       (SELECT avg(m.age) FROM health_record r JOIN ({CLEAN_MATRIX_SQL}) m USING (health_data_id) WHERE r.customer_id = c.customer_id) AS avg_age,
       (SELECT avg(m.risk_score) FROM health_record r JOIN ({CLEAN_MATRIX_SQL}) m USING (health_data_id) WHERE r.customer_id = c.customer_id) AS avg_risk
FROM c GROUP BY customer_id
"""

PATIENT_RISK_TREND_SQL = f"""
WITH d AS (SELECT customer_id, collection_date AS day, avg(risk_score) AS risk
           FROM health_record JOIN ({FEATURE_MATRIX_SQL}) m USING (health_data_id)
           WHERE risk_score IS NOT NULL AND collection_date IS NOT NULL GROUP BY ALL)
SELECT customer_id, count(*) AS dates, min(day) AS first_date, max(day) AS last_date,
       arg_min(risk, day) AS first_risk, arg_max(risk, day) AS last_risk,
       CASE WHEN abs(365 * regr_slope(risk, date_diff('day', DATE '1970-01-01', day))) < 1e-9 THEN 0
            ELSE 365 * regr_slope(risk, date_diff('day', DATE '1970-01-01', day)) END AS slope_per_year
FROM d GROUP BY customer_id HAVING count(*) > 1
"""

SEGMENT_INERTIA_SQL = f"""
WITH l AS (SELECT run_id, scope, health_data_id, arg_max(cluster, assignment_id) AS cluster FROM segment_assignment GROUP BY ALL),
v AS (SELECT 'overall' AS scope, NULL AS medical_department, health_data_id, z_age, z_risk, z_gender, z_department FROM ({STANDARDIZE_SQL}) s
      UNION ALL SELECT 'department', medical_department, health_data_id, z_age, z_risk, z_gender, z_department FROM ({STANDARDIZE_BY_DEPARTMENT_SQL}) d),
p AS (SELECT * FROM l JOIN v USING (scope, health_data_id)),
m AS (SELECT run_id, scope, medical_department, cluster, count(*) AS n, avg(z_age) AS a, avg(z_risk) AS r, avg(z_gender) AS g, avg(z_department) AS d
      FROM p GROUP BY ALL)
SELECT run_id, started_at, seed, model_version, scope, m.medical_department, cluster, n,
       (SELECT sum((z_age - a) ** 2 + (z_risk - r) ** 2 + (z_gender - g) ** 2 + (z_department - d) ** 2) FROM p
        WHERE p.run_id = m.run_id AND p.scope = m.scope AND p.cluster = m.cluster
          AND p.medical_department IS NOT DISTINCT FROM m.medical_department) AS inertia
FROM m JOIN segmentation_run USING (run_id)
"""

SEGMENT_NEW_RECORDS_SQL = f"""
WITH l AS (SELECT run_id, health_data_id, arg_max(cluster, assignment_id) AS cluster
           FROM segment_assignment JOIN segmentation_run USING (run_id) WHERE scope = 'overall' GROUP BY ALL),
v AS MATERIALIZED ({STANDARDIZE_SQL}),
c AS (SELECT run_id, cluster, avg(z_age) AS a, avg(z_risk) AS r, avg(z_gender) AS g, avg(z_department) AS d
      FROM l JOIN v USING (health_data_id) GROUP BY ALL),
p AS (SELECT run_id, v.health_data_id, cluster, sqrt((z_age - a) ** 2 + (z_risk - r) ** 2 + (z_gender - g) ** 2 + (z_department - d) ** 2) AS distance
      FROM c, v WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.run_id = c.run_id AND l.health_data_id = v.health_data_id))
SELECT run_id, health_data_id, arg_min(cluster, (round(distance, 9), cluster)) AS cluster, min(distance) AS distance FROM p GROUP BY ALL
"""

SYMPTOM_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT health_data_id, feature_name AS symptom, risk_score FROM health_feature JOIN ({FEATURE_MATRIX_SQL}) m USING (health_data_id)
           WHERE feature_type = 'symptom' AND feature_name IS NOT NULL),
n AS (SELECT symptom, count(*) AS n FROM s GROUP BY symptom)
SELECT a.symptom AS symptom_a, b.symptom AS symptom_b, count(*) AS records,
       count(*) * (SELECT count(DISTINCT health_data_id) FROM s) / any_value(x.n * y.n) AS lift, avg(a.risk_score) AS avg_risk
FROM s a JOIN s b ON a.health_data_id = b.health_data_id AND a.symptom < b.symptom
JOIN n x ON x.symptom = a.symptom JOIN n y ON y.symptom = b.symptom GROUP BY a.symptom, b.symptom
"""

UNDERWRITING_SNAPSHOT_SQL = f"""
WITH c AS (SELECT DISTINCT contract_id, customer_id, issue_date FROM insurance_contract),
k AS (SELECT contract_id, collection_date AS day, m.age, m.risk_score FROM c JOIN health_record r USING (customer_id) JOIN ({CLEAN_MATRIX_SQL}) m USING (health_data_id)
      WHERE collection_date <= issue_date),
l AS (SELECT contract_id, count(*) AS notes, max(day) AS note_date FROM k GROUP BY contract_id)
SELECT contract_id, customer_id, issue_date, coalesce(notes, 0) AS notes, note_date,
       (SELECT avg(age) FROM k WHERE k.contract_id = c.contract_id AND day = note_date) AS age,
       (SELECT avg(risk_score) FROM k WHERE k.contract_id = c.contract_id AND day = note_date) AS risk_score,
       date_diff('day', note_date, issue_date) AS days_old
FROM c LEFT JOIN l USING (contract_id)
"""

RISK_BASED_PREMIUMS_SQL = f"""
WITH t AS (SELECT DISTINCT contract_id, lower(contract_type) AS contract_type, premium_amount FROM insurance_contract WHERE contract_type IS NOT NULL),
r AS MATERIALIZED (SELECT * FROM t JOIN ({UNDERWRITING_SNAPSHOT_SQL}) s USING (contract_id) WHERE age IS NOT NULL),
f AS (SELECT contract_type, count(*) AS n, avg(age) AS ma, avg(risk_score) AS mr, avg(premium_amount) AS mp, var_pop(age) AS aa, var_pop(risk_score) AS rr,
             covar_pop(age, risk_score) AS ar, covar_pop(age, premium_amount) AS ap, covar_pop(risk_score, premium_amount) AS rp
      FROM r WHERE premium_amount >= 0 GROUP BY contract_type)
SELECT contract_id, contract_type, premium_amount, coalesce(n, 0) AS fitted,
       CASE WHEN n >= 10 AND aa * rr - ar * ar > 1e-10 * aa * rr
            THEN mp + ((ap * rr - rp * ar) * (age - ma) + (rp * aa - ap * ar) * (risk_score - mr)) / (aa * rr - ar * ar) END AS expected_premium
FROM r LEFT JOIN f USING (contract_type)
"""
