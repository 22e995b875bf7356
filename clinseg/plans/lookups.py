"""Lookup, join, count and integrity jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg import schemas
from clinseg.operators import lookups as lk
from clinseg.operators import maintenance as mt
from clinseg.session import new_work_dir
from clinseg.sources.sinks import write_table
from clinseg.sources.tables import Tables


def records_join_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lk.records_join_features(t.health_record, t.health_feature)


def records_left_join_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lk.records_left_join_features(t.health_record, t.health_feature)


def records_by_date_range(spark: SparkSession, tables_dir: str, start_date="2020-01-01",
                          end_date="2020-12-31") -> DataFrame:
    return lk.records_by_date_range(Tables(spark, tables_dir).health_record, start_date, end_date)


def records_by_key(spark: SparkSession, tables_dir: str, column: str = "feature_type",
                   values=("risk", "category")) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lk.records_by_key(t.health_record, t.health_feature, column, values)


def pending_notes(spark: SparkSession, tables_dir: str, limit=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lk.pending_notes(t.health_record, t.health_feature, limit)


def pending_by_flag(spark: SparkSession, tables_dir: str, limit=None) -> DataFrame:
    return lk.pending_by_flag(Tables(spark, tables_dir).health_record, limit)


def customer_records(spark: SparkSession, tables_dir: str,
                     customer_ids=("CUST", "CUST_000000", "CUST_000001", "CUST_000001", "NO_SUCH_CUSTOMER")) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lk.customer_records(t.patient, t.health_record, customer_ids)


def related_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lk.related_rows(t.patient, t.health_record, t.insurance_contract, t.account_member)


def record_count_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.record_count_by_customer(Tables(spark, tables_dir).health_record)


def feature_count_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lk.feature_count_by_record(t.health_record, t.health_feature)


def _core_tables(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return {table.name: t[table.name] for table in schemas.CORE_TABLES}


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the violations table of every core table (nothing is dropped) and return it."""
    out = mt.constraint_audit(_core_tables(spark, tables_dir))
    return write_table(out, new_work_dir(spark, "constraint_audit") + "/violations")


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the orphans table over every declared foreign key and return it."""
    out = mt.foreign_key_orphans(_core_tables(spark, tables_dir))
    return write_table(out, new_work_dir(spark, "foreign_key_orphans") + "/orphans")


# Customers removed by the registered cascade_delete run: some with and some
# without contracts, the catch-all customer, and an unknown id.
DEFAULT_DELETE_IDS = ("CUST_000001", "CUST_000002", "CUST_000003", "CUST_000010", "CUST", "NO_SUCH_CUSTOMER")


def cascade_delete(spark: SparkSession, tables_dir: str, customer_ids=DEFAULT_DELETE_IDS) -> DataFrame:
    """Delete customers with their cascading rows; write the surviving tables and the report."""
    t = Tables(spark, tables_dir)
    report, survivors = mt.cascade_delete(customer_ids, t.patient, t.health_record, t.health_feature,
                                          t.account_member, t.insurance_contract, t.contract_benefit)
    work = new_work_dir(spark, "cascade_delete")
    report = write_table(report, f"{work}/delete_report")
    for name, rows in survivors.items():
        rows.write.parquet(f"{work}/{name}")
    return report


def features_partitioned_write(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write health_feature partitioned by feature_type; check that a type filter prunes partitions."""
    target = target or new_work_dir(spark, "features_partitioned_write") + "/health_feature"
    written = write_table(Tables(spark, tables_dir).health_feature, target, partition_by=["feature_type"])
    counts = written.groupBy("feature_type").agg(F.count(F.lit(1)).alias("row_count"))
    probe = counts.orderBy("feature_type").first()
    if probe is not None:
        one = written.filter(F.col("feature_type") == probe["feature_type"])
        plan = one._jdf.queryExecution().executedPlan().toString()
        pruned = [line for line in plan.splitlines() if "PartitionFilters: [" in line and "feature_type" in line]
        if not pruned or one.count() != probe["row_count"]:
            raise RuntimeError("a filter on feature_type did not prune the written partitions:\n" + plan)
    return counts


def clustered_write(spark: SparkSession, tables_dir: str, target: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Store records range-ordered by customer and contracts by account, each file sorted by its key.

    The rows of a key are in one file, unless they are more than an even share of a file; then they fill neighbouring ones.
    """
    target = target or new_work_dir(spark, "clustered_write")
    t = Tables(spark, tables_dir)
    out = []
    for name, key, own in (("health_record", "customer_id", "health_data_id"), ("insurance_contract", "account_id", "contract_id")):
        df = t[name]
        files = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        heavy = df.groupBy(key).count().filter(F.col("count") > df.count() / files).collect()  # fewer than there are files
        split = F.col(key).isNull() | F.col(key).isin([r[0] for r in heavy if r[0] is not None])
        order = [F.col(key).asc_nulls_last(), F.when(split, F.col(own))]
        laid = (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
        written = write_table(laid.sortWithinPartitions(*order), f"{target}/{name}")
        out.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                           "row_count"))
    return out[0].unionByName(out[1])


# Reference SQL (DuckDB dialect, tables as views named after them) stating what
# each lookup returns with the default parameters; tests compare the jobs with it.
RECORDS_JOIN_FEATURES_SQL = """
SELECT f.feature_id, f.health_data_id, r.customer_id, r.disease_category,
       f.feature_type, f.feature_name, f.feature_value
FROM health_feature f JOIN health_record r ON r.health_data_id = f.health_data_id
"""

RECORDS_LEFT_JOIN_FEATURES_SQL = """
SELECT r.health_data_id, r.customer_id, f.feature_id, f.feature_type, f.feature_name, f.feature_value
FROM health_record r LEFT JOIN health_feature f ON r.health_data_id = f.health_data_id
"""

RECORDS_BY_DATE_RANGE_SQL = """
SELECT * FROM health_record WHERE collection_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""

RECORDS_BY_KEY_SQL = """
SELECT 'health_feature' AS table_name, feature_id AS row_key
FROM health_feature WHERE feature_type IN ('risk', 'category')
"""

PENDING_NOTES_SQL = """
SELECT r.health_data_id, r.file_path FROM health_record r
WHERE r.data_type = 'clinical_note'
  AND NOT EXISTS (SELECT 1 FROM health_feature f WHERE f.health_data_id = r.health_data_id)
"""

PENDING_BY_FLAG_SQL = """
SELECT health_data_id, file_path FROM health_record
WHERE data_type = 'clinical_note' AND (processed_flag IS NULL OR processed_flag <> 'TRUE')
"""

CUSTOMER_RECORDS_SQL = """
SELECT r.* FROM health_record r
WHERE r.customer_id IN ('CUST', 'CUST_000000', 'CUST_000001', 'NO_SUCH_CUSTOMER')
  AND r.customer_id IN (SELECT customer_id FROM patient)
"""

RECORD_COUNT_BY_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS n FROM health_record GROUP BY customer_id
"""

FEATURE_COUNT_BY_RECORD_SQL = """
SELECT r.health_data_id, count(f.health_data_id) AS n
FROM health_record r LEFT JOIN health_feature f ON f.health_data_id = r.health_data_id
GROUP BY r.health_data_id
"""

RELATED_ROWS_SQL = """
SELECT p.customer_id,
       coalesce((SELECT list_sort(list_distinct(list(health_data_id))) FROM health_record r
                 WHERE r.customer_id = p.customer_id), []) AS record_ids,
       coalesce((SELECT list_sort(list_distinct(list(contract_id))) FROM insurance_contract c
                 WHERE c.customer_id = p.customer_id), []) AS contract_ids,
       coalesce((SELECT list_sort(list_distinct(list(account_member_id))) FROM account_member m
                 WHERE m.customer_id = p.customer_id), []) AS member_ids
FROM (SELECT DISTINCT customer_id FROM patient) p
"""

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS fk_column, c.{col} AS value, count(*) AS n
FROM {child} c WHERE c.{col} IS NOT NULL
  AND c.{col} NOT IN (SELECT {schemas.TABLES[parent].key} FROM {parent} WHERE {schemas.TABLES[parent].key} IS NOT NULL)
GROUP BY c.{col}"""
    for child, col, parent, _ in schemas.FOREIGN_KEYS
)


def _constraint_audit_sql() -> str:
    parts = []
    for table in schemas.CORE_TABLES:
        key = table.key
        rules = [("not_null", c, f"{c} IS NULL") for c in table.not_null]
        for col, dtype in table.columns:
            limit = schemas.max_length(table, col) if dtype == schemas.S else None
            if limit is not None:
                rules.append(("length", col, f"length({col}) > {limit}"))
        for col, low, high in table.checks:
            conds = ([f"{col} < {low}"] if low is not None else []) + ([f"{col} > {high}"] if high is not None else [])
            rules.append(("check", col, " OR ".join(conds)))
        for rule, col, cond in rules:
            parts.append(f"SELECT '{table.name}' AS table_name, '{rule}' AS rule, '{col}' AS column_name, "
                         f"{key} AS row_key, count(*) AS n FROM {table.name} WHERE coalesce({cond}, false) "
                         f"GROUP BY {key}")
        parts.append(f"SELECT '{table.name}', 'pk', '{key}', NULL, count(*) FROM {table.name} "
                     f"WHERE {key} IS NULL HAVING count(*) > 0")
        parts.append(f"SELECT '{table.name}', 'pk', '{key}', {key}, count(*) FROM {table.name} "
                     f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_AUDIT_SQL = _constraint_audit_sql()

CASCADE_DELETE_SQL = f"""
WITH target AS (SELECT DISTINCT customer_id FROM patient
                WHERE customer_id IN ({", ".join("'" + i + "'" for i in DEFAULT_DELETE_IDS)})),
blocked AS (SELECT customer_id FROM target WHERE customer_id IN (SELECT customer_id FROM insurance_contract)),
doomed AS (SELECT customer_id FROM target WHERE customer_id NOT IN (SELECT customer_id FROM blocked)),
gone AS (SELECT DISTINCT health_data_id FROM health_record WHERE customer_id IN (SELECT customer_id FROM doomed))
SELECT DISTINCT * FROM (
  SELECT 'patient' AS table_name, customer_id AS row_key, 'deleted' AS outcome FROM doomed
  UNION ALL SELECT 'health_record', health_data_id, 'deleted' FROM gone
  UNION ALL SELECT 'health_feature', feature_id, 'deleted' FROM health_feature
            WHERE health_data_id IN (SELECT health_data_id FROM gone)
  UNION ALL SELECT 'account_member', account_member_id, 'deleted' FROM account_member
            WHERE customer_id IN (SELECT customer_id FROM doomed)
  UNION ALL SELECT 'patient', customer_id, 'blocked' FROM blocked) t
"""

FEATURES_PARTITIONED_WRITE_SQL = """
SELECT feature_type, count(*) AS row_count FROM health_feature GROUP BY feature_type
"""

CLUSTERED_WRITE_SQL = """
SELECT 'health_record' AS table_name, count(*) AS row_count FROM health_record
UNION ALL SELECT 'insurance_contract', count(*) FROM insurance_contract
"""
