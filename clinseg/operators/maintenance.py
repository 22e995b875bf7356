"""Table maintenance and integrity: insert-if-absent, idempotent appends,
cascading deletes, defaults, constraint and foreign-key audits.

Parquet tables are append-only here: inserts are computed with ``left_anti``
joins against the keys already stored, so replaying a load inserts nothing,
and deletes produce the surviving rows for a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinseg import schemas
from clinseg.operators.ingest import NOTE_SOURCE_ID, NOTE_SOURCE_NAME, parse_note_filenames, note_file_listing


def conform(df: DataFrame, table: schemas.Table, run_ts=None) -> DataFrame:
    """Complete partial rows to ``table``'s schema in declared order.

    Missing columns take the declared default (a run timestamp, a constant) or null.
    """
    cols = []
    for name, dtype in table.columns:
        if name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
            continue
        default = table.defaults.get(name)
        value = F.lit(run_ts) if default == "run_ts" else F.lit(default)
        cols.append(value.cast(dtype).alias(name))
    return df.select(*cols)


def apply_defaults(partial: DataFrame, run_ts, table: schemas.Table = schemas.HEALTH_RECORD) -> DataFrame:
    return conform(partial, table, run_ts)


def new_by_key(candidates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Candidate rows whose ``key`` is not stored yet (one row per key).

    A load is usually small next to the stored table, so the stored keys are
    first narrowed to the candidates' keys with a semi-join (a broadcast probe
    over one column, no shuffle of the stored table once the candidate side
    is known to be small), and the anti-join then runs between two small sides.
    """
    fresh = candidates.dropDuplicates([key])
    known = existing.select(key).join(fresh.select(key), key, "left_semi")
    return fresh.join(known, key, "left_anti")


def ensure_customers(listing: DataFrame, patients: DataFrame, run_date=None) -> DataFrame:
    """Placeholder patients (jane / doe) for parsed customer ids not yet in the patient table."""
    ids = parse_note_filenames(note_file_listing(listing), run_date).select("customer_id")
    fresh = new_by_key(ids, patients.select("customer_id"), "customer_id")
    return conform(fresh.withColumn("first_name", F.lit("jane")).withColumn("last_name", F.lit("doe")),
                   schemas.PATIENT)


def ensure_data_source(sources: DataFrame, source_id: str = NOTE_SOURCE_ID,
                       source_name: str = NOTE_SOURCE_NAME) -> DataFrame:
    """The note source row, when no row with its id exists."""
    spark = sources.sparkSession
    row = spark.range(1).select(F.lit(source_id).alias("source_id"), F.lit(source_name).alias("source_name"))
    return conform(row.join(sources.select("source_id"), "source_id", "left_anti"), schemas.DATA_SOURCE)


def fits_table(entries: Column) -> Column:
    """Whether an array of features (type, name, value) has any, and all are short enough to be stored."""
    return (F.size(entries) > 0) & F.forall(entries, lambda e: F.coalesce(
        (F.length(e["feature_name"]) <= 100) & (F.length(e["feature_value"]) <= 100) & (F.length(e["feature_type"]) <= 50), F.lit(True)))


def feature_rejects(candidates: DataFrame) -> DataFrame:
    """Records whose candidate rows break a length rule, with the reason (whole record rejected)."""
    too_long = (
        F.when(F.length("feature_name") > 100, F.lit("feature_name longer than 100"))
        .when(F.length("feature_value") > 100, F.lit("feature_value longer than 100"))
        .when(F.length("feature_type") > 50, F.lit("feature_type longer than 50"))
    )
    return candidates.select("health_data_id", too_long.alias("reason")).filter(F.col("reason").isNotNull()).groupBy(
        "health_data_id").agg(F.min("reason").alias("reason"))


def insert_new_features(candidates: DataFrame, existing: DataFrame):
    """(rows to append, rejected records).  A record with any over-long row appends nothing."""
    rejects = feature_rejects(candidates)
    accepted = candidates.join(rejects.select("health_data_id"), "health_data_id", "left_anti")
    return new_by_key(accepted, existing, "feature_id"), rejects


def cascade_delete(customer_ids, patients: DataFrame, records: DataFrame, features: DataFrame,
                   members: DataFrame, contracts: DataFrame, benefits: DataFrame):
    """Rows deleted by removing ``customer_ids`` and what cascades from them.

    Records, their features and memberships cascade from a customer; a
    customer still referenced by a contract (a non-cascading key) is blocked
    and nothing of it is deleted.  Returns (report, survivors) where report has
    one row per (table_name, row_key, outcome) and survivors maps table name to
    its remaining rows.

    The customers to delete are a list, so they are broadcast.  Their records may be many, and one record may hold
    much of the feature table.  So each task hashes its share of the deleted records' ids and reads the features past
    them; a sort would hold all features of that record in one task.
    """
    ids = list(set(customer_ids))
    target = patients.filter(F.col("customer_id").isin(ids)).select("customer_id").distinct()
    blocked = target.join(contracts.filter(F.col("customer_id").isin(ids)).select("customer_id"),
                          "customer_id", "left_semi")
    doomed = F.broadcast(target.join(blocked, "customer_id", "left_anti"))
    gone_records = records.join(doomed, "customer_id", "left_semi").select("health_data_id").hint("shuffle_hash")
    gone_features = features.join(gone_records, "health_data_id", "left_semi")
    gone_members = members.join(doomed, "customer_id", "left_semi")

    def rows(df, table, key, outcome="deleted"):
        return df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                         F.lit(outcome).alias("outcome"))

    report = (
        rows(doomed, "patient", "customer_id")
        .unionByName(rows(gone_records, "health_record", "health_data_id"))
        .unionByName(rows(gone_features, "health_feature", "feature_id"))
        .unionByName(rows(gone_members, "account_member", "account_member_id"))
        .unionByName(rows(blocked, "patient", "customer_id", "blocked"))
        .distinct()
    )
    survivors = {
        "patient": patients.join(doomed, "customer_id", "left_anti"),
        "health_record": records.join(doomed, "customer_id", "left_anti"),
        "health_feature": features.join(gone_records, "health_data_id", "left_anti"),
        "account_member": members.join(doomed, "customer_id", "left_anti"),
        "insurance_contract": contracts,
        "contract_benefit": benefits,
    }
    return report, survivors


def constraint_audit(tables: dict) -> DataFrame:
    """Primary-key, NOT NULL, length and CHECK violations of each given table.

    ``tables`` maps a table name of :mod:`clinseg.schemas` to its DataFrame.
    One row per (table_name, rule, column_name, row_key) with the violating
    row count.  Each table is read once: one ``groupBy`` on its key counts the
    rows and the rows breaking each rule (partial aggregation), and only the
    non-zero counts are expanded.
    """
    out = None
    for name, df in tables.items():
        table = schemas.TABLES[name]
        key = table.key
        checks = []
        for col in table.not_null:
            checks.append(("not_null", col, F.col(col).isNull()))
        for col, dtype in table.columns:
            if col in df.columns and dtype == schemas.S:
                limit = schemas.max_length(table, col)
                if limit is not None:
                    checks.append(("length", col, F.length(col) > limit))
        for col, low, high in table.checks:
            cond = F.lit(False)
            if low is not None:
                cond = cond | (F.col(col) < low)
            if high is not None:
                cond = cond | (F.col(col) > high)
            checks.append(("check", col, cond))
        counts = df.groupBy(F.col(key).alias("row_key")).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
        rows = F.col("_rows")
        pk = F.when(F.col("row_key").isNull() | (rows > 1), rows).otherwise(F.lit(0))
        entries = [F.struct(F.lit("pk").alias("rule"), F.lit(key).alias("column_name"), pk.alias("n"))] + [
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_c{i}").alias("n"))
            for i, (rule, col, _) in enumerate(checks)]
        part = counts.select("row_key", F.inline(F.filter(F.array(*entries), lambda e: e["n"] > 0))).select(
            F.lit(name).alias("table_name"), "rule", "column_name", F.col("row_key").cast("string").alias("row_key"),
            F.col("n").cast("bigint").alias("n"))
        out = part if out is None else out.unionByName(part)
    return out


def foreign_key_orphans(tables: dict, keys=schemas.FOREIGN_KEYS) -> DataFrame:
    """Child rows whose non-null foreign key has no parent, counted per value.

    Each child table is scanned once, emitting (child, column, parent, value)
    for all its keys; the edges are counted per value first (partial
    aggregation, so a hot value is one row per map task) and meet the union of
    all parent keys in a single anti-join.
    """
    by_child = {}
    for child, col, parent, _ in keys:
        if child in tables and parent in tables:
            by_child.setdefault(child, []).append((col, parent))
    edges = None
    for child, fks in by_child.items():
        entries = F.array(*[F.struct(F.lit(col).alias("fk_column"), F.lit(parent).alias("parent"),
                                     F.col(col).cast("string").alias("value")) for col, parent in fks])
        part = tables[child].select(F.inline(entries)).filter(F.col("value").isNotNull()).groupBy(
            "fk_column", "parent", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("child_table", F.lit(child))
        edges = part if edges is None else edges.unionByName(part)
    if edges is None:
        return None
    parents = None
    for parent in sorted({p for fks in by_child.values() for _, p in fks}):
        pkey = schemas.TABLES[parent].key
        part = tables[parent].select(F.lit(parent).alias("parent"), F.col(pkey).cast("string").alias("value"))
        parents = part if parents is None else parents.unionByName(part)
    orphans = edges.join(parents.filter(F.col("value").isNotNull()).distinct(), ["parent", "value"], "left_anti")
    return orphans.select("child_table", "fk_column", "value", "n")
