"""Lookups, joins and counts over the catalog (predicates stay Column expressions
so they reach the Parquet scan as pushed filters)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_JOIN_COLUMNS = ("feature_id", "feature_type", "feature_name", "feature_value")


def records_join_features(records: DataFrame, features: DataFrame) -> DataFrame:
    """Feature rows of known records with the record's customer and category."""
    return features.select("health_data_id", *FEATURE_JOIN_COLUMNS).join(
        records.select("health_data_id", "customer_id", "disease_category"), "health_data_id", "inner"
    ).select("feature_id", "health_data_id", "customer_id", "disease_category",
             "feature_type", "feature_name", "feature_value")


def records_left_join_features(records: DataFrame, features: DataFrame) -> DataFrame:
    """Every record, with its feature rows or one row of null feature columns.

    Written as the inner join plus the records without features, so the record
    holding a large share of all feature rows sits on the side of the join that
    adaptive execution can split; the records without features come from an
    anti-join against the distinct feature keys.
    """
    matched = features.select("health_data_id", *FEATURE_JOIN_COLUMNS).join(
        records.select("health_data_id", "customer_id"), "health_data_id", "inner")
    bare = records.select("health_data_id", "customer_id").join(
        feature_keys(features), "health_data_id", "left_anti")
    for c in FEATURE_JOIN_COLUMNS:
        bare = bare.withColumn(c, F.lit(None).cast("string"))
    cols = ["health_data_id", "customer_id", *FEATURE_JOIN_COLUMNS]
    return matched.select(*cols).unionByName(bare.select(*cols))


def feature_keys(features: DataFrame) -> DataFrame:
    """Distinct record ids that have feature rows (aggregated, so a hot record is one row)."""
    return features.select("health_data_id").distinct()


def records_by_date_range(records: DataFrame, start_date, end_date) -> DataFrame:
    """Records with start_date <= collection_date <= end_date (null dates never match)."""
    return records.filter(F.col("collection_date").between(F.lit(start_date).cast("date"),
                                                           F.lit(end_date).cast("date")))


def records_by_key(records: DataFrame, features: DataFrame, column: str, values) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly, as (table_name, row_key)."""
    if column in ("health_data_id", "data_type", "diagnosis"):
        table, df = "health_record", records
    elif column in ("feature_type", "feature_name"):
        table, df = "health_feature", features
    else:
        raise ValueError(f"no indexed lookup on column {column!r}")
    return df.filter(F.col(column).isin(list(values))).select(
        F.lit(table).alias("table_name"), F.col(df.columns[0]).alias("row_key"))


def pending_notes(records: DataFrame, features: DataFrame, limit=None) -> DataFrame:
    """Clinical-note records with no feature row, optionally the ``limit`` lowest ids."""
    out = records.filter(F.col("data_type") == "clinical_note").select("health_data_id", "file_path").join(
        feature_keys(features), "health_data_id", "left_anti")
    return out.orderBy("health_data_id").limit(int(limit)) if limit else out


def pending_by_flag(records: DataFrame, limit=None) -> DataFrame:
    """Older rule: clinical notes whose processed flag is null or not exactly 'TRUE'."""
    out = records.filter(
        (F.col("data_type") == "clinical_note") & ~F.col("processed_flag").eqNullSafe("TRUE")
    ).select("health_data_id", "file_path")
    return out.orderBy("health_data_id").limit(int(limit)) if limit else out


def customer_records(patients: DataFrame, records: DataFrame, customer_ids) -> DataFrame:
    """Records of the given customers that exist in the patient table."""
    wanted = patients.filter(F.col("customer_id").isin(list(set(customer_ids)))).select("customer_id")
    return records.filter(F.col("customer_id").isin(list(set(customer_ids)))).join(
        wanted, "customer_id", "left_semi").select(*records.columns)


def related_rows(patients: DataFrame, records: DataFrame, contracts: DataFrame, members: DataFrame) -> DataFrame:
    """Per patient: sorted distinct ids of its records, contracts and memberships.

    Each child table is reduced to one row per customer first (no fan-out).
    """
    def ids(df, key, name):
        return df.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.array_sort(F.collect_set(key)).alias(name))

    empty = F.array().cast("array<string>")
    out = (
        patients.select("customer_id").distinct()
        .join(ids(records, "health_data_id", "record_ids"), "customer_id", "left")
        .join(ids(contracts, "contract_id", "contract_ids"), "customer_id", "left")
        .join(ids(members, "account_member_id", "member_ids"), "customer_id", "left")
    )
    return out.select("customer_id", *[F.coalesce(F.col(c), empty).alias(c)
                                       for c in ("record_ids", "contract_ids", "member_ids")])


def record_count_by_customer(records: DataFrame) -> DataFrame:
    return records.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))


def feature_count_by_record(records: DataFrame, features: DataFrame) -> DataFrame:
    """Features per record, 0 included (aggregated before the join)."""
    counts = features.groupBy("health_data_id").agg(F.count(F.lit(1)).alias("n"))
    return records.select("health_data_id").join(counts, "health_data_id", "left").select(
        "health_data_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def ingest_counts(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """listed, inserted and skipped counts of one catalog load."""
    known = existing.select("health_data_id").distinct().withColumn("_known", F.lit(True))
    flagged = candidates.select("health_data_id").join(known, "health_data_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("_known").isNull()).alias("inserted"),
        F.count_if(F.col("_known").isNotNull()).alias("skipped"),
    )
