"""Long-to-wide pivots of the feature store, and per-customer summaries.

Feature rows are aggregated per record *before* they meet the record table:
partial (map-side) aggregation collapses a hot record, such as a bulk import
holding a tenth of all feature rows, to one row per map task, so the join that
follows sees one row per record on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinseg.functions.columns import signed_number, unsigned_decimal

MATRIX_NAMES = ("age", "risk_score", "gender", "medical_department")


def _gender_code(value):
    low = F.lower(value)
    return F.when(low == "male", 1).when(low == "female", 0).otherwise(-1)


def _measures(name, value):
    return [
        F.max(F.when(name == "age", unsigned_decimal(value))).alias("age"),
        F.max(F.when(name == "risk_score", unsigned_decimal(value))).alias("risk_score"),
        F.max(F.when(name == "gender", _gender_code(value))).cast("int").alias("gender_encoded"),
    ]


def feature_matrix(records: DataFrame, features: DataFrame) -> DataFrame:
    """One numeric row per record with at least one feature row.

    ``age`` and ``risk_score`` are the largest values that are unsigned decimal
    text ('45' and '45.' pass; '45 years', '-1', '.5', '1e-05' do not), matched by
    feature name whatever the feature type.  ``gender_encoded`` is the largest of
    male 1, female 0, anything else -1, null without a gender row.
    """
    name, value = F.col("feature_name"), F.col("feature_value")
    per_record = features.groupBy("health_data_id").agg(*_measures(name, value))
    return per_record.join(
        records.select("health_data_id", "disease_category"), "health_data_id", "inner"
    ).select("health_data_id", "age", "risk_score", "gender_encoded", "disease_category")


def _departments(features: DataFrame) -> DataFrame:
    """The largest department by code point of each record that has one.

    A largest text needs sorted rows.  Apart from the numbers, only the few department rows are sorted.
    """
    return features.filter(F.col("feature_name") == "medical_department").groupBy("health_data_id").agg(
        F.max("feature_value").alias("medical_department"), F.count(F.lit(1)).alias("dept_rows"))


def department_matrix(records: DataFrame, features: DataFrame) -> DataFrame:
    """The feature matrix over age, risk, gender and department rows only.

    Only records with a ``medical_department`` row get a row; the department is
    the largest of its values by code point.
    """
    name, value = F.col("feature_name"), F.col("feature_value")
    numbers = features.filter(name.isin(*MATRIX_NAMES)).groupBy("health_data_id").agg(*_measures(name, value))
    return numbers.join(_departments(features), "health_data_id", "inner").join(
        records.select("health_data_id", "disease_category"), "health_data_id", "inner"
    ).select("health_data_id", "age", "risk_score", "gender_encoded", "medical_department", "disease_category")


def record_measures(records: DataFrame, features: DataFrame) -> DataFrame:
    """Both matrices in one pass over the feature rows.

    Age, risk and gender follow the same rules in both matrices, so one
    per-record aggregation yields the feature matrix (every row) and the
    department matrix (rows with ``dept_rows``).
    """
    numbers = features.groupBy("health_data_id").agg(*_measures(F.col("feature_name"), F.col("feature_value")))
    return numbers.join(_departments(features), "health_data_id", "left").join(records.select("health_data_id", "disease_category"), "health_data_id", "inner")


def feature_matrix_of(measures: DataFrame) -> DataFrame:
    return measures.select("health_data_id", "age", "risk_score", "gender_encoded", "disease_category")


def department_matrix_of(measures: DataFrame) -> DataFrame:
    return measures.filter(F.col("dept_rows") > 0).select(
        "health_data_id", "age", "risk_score", "gender_encoded", "medical_department", "disease_category")


def eligible_departments(dept_matrix: DataFrame, k: int = 4) -> DataFrame:
    """Departments with at least ``k`` rows and ``k`` rows holding both age and risk."""
    return (
        dept_matrix.filter(F.col("medical_department").isNotNull())
        .groupBy("medical_department")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_if(F.col("age").isNotNull() & F.col("risk_score").isNotNull()).alias("complete"))
        .filter((F.col("rows") >= k) & (F.col("complete") >= k))
    )


def department_overview(dept_matrix: DataFrame) -> DataFrame:
    """Per department: records with age and risk, and their mean age and risk."""
    return (
        dept_matrix.filter(F.col("age").isNotNull() & F.col("risk_score").isNotNull())
        .groupBy("medical_department")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("age").alias("avg_age"), F.avg("risk_score").alias("avg_risk"))
    )


def summary_sums(records: DataFrame, features: DataFrame, risk_type: str = "risk", how: str = "left") -> DataFrame:
    """What a customer's summary is made of, in sums that can be added up later.

    ``symptom_count, risk_sum, risk_count, last_update`` and ``rows`` (all feature rows) for each ``customer_id``.  With ``how`` as
    inner, only customers with feature rows get one.
    """
    ftype, risk = F.col("feature_type"), signed_number(F.col("feature_value"))
    per_record = features.groupBy("health_data_id").agg(
        F.count_if(ftype == "symptom").alias("symptom_count"),
        F.sum(F.when(ftype == risk_type, risk)).alias("risk_sum"),
        F.count(F.when(ftype == risk_type, risk)).alias("risk_count"),
        F.max("created_timestamp").alias("last_update"),
        F.count("*").alias("rows"),
    )
    joined = records.select("health_data_id", "customer_id").join(per_record, "health_data_id", how)
    return _added(joined)


def _added(sums: DataFrame) -> DataFrame:
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    return sums.groupBy("customer_id").agg(
        total("symptom_count"), F.sum("risk_sum").alias("risk_sum"), total("risk_count"), F.max("last_update").alias("last_update"), total("rows"))


def merged_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored sums of all customers with new ones added."""
    return _added(stored.unionByName(new))


def summary_of(sums: DataFrame) -> DataFrame:
    """Symptom rows, mean risk (null without any) and latest feature time of each customer."""
    return sums.select("customer_id", "symptom_count", F.try_divide("risk_sum", "risk_count").alias("avg_risk_score"), "last_update")


def patient_symptom_summary(records: DataFrame, features: DataFrame, risk_type: str = "risk") -> DataFrame:
    """Per customer over records left-joined to features.

    Symptom rows, mean numeric risk (rows of type ``risk_type``; 'risk_score'
    reproduces the original view, whose mean was always null) and latest
    feature time.  Customers whose records have no features get 0, null, null.
    """
    return summary_of(summary_sums(records, features, risk_type))
