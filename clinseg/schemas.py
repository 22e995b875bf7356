"""Table definitions: column types, primary keys, NOT NULL and length rules, keys.

One registry drives table creation (:func:`init_tables`), default filling
(``apply_defaults``), the constraint audit and the foreign-key checks, so a
rule is stated once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import types as T

S, D, I, DT, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.DateType(), T.TimestampNTZType())


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple  # (name, type) pairs; the first column is the primary key
    not_null: tuple = ()
    checks: tuple = ()  # (column, low, high); null passes, either bound may be None
    defaults: dict = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list:
        return [c for c, _ in self.columns]


def _t(name, cols, not_null=(), checks=(), defaults=None):
    return Table(name, tuple(cols), tuple(not_null), tuple(checks), dict(defaults or {}))


# Tables read and written by the jobs.
PATIENT = _t("patient", [
    ("customer_id", S), ("first_name", S), ("last_name", S), ("dob", DT), ("gender", S),
    ("email", S), ("phone", S), ("status", S)], not_null=("first_name", "last_name"))
DATA_SOURCE = _t("data_source", [
    ("source_id", S), ("source_name", S), ("source_type", S), ("data_domain", S),
    ("storage_location", S), ("format", S), ("size_gb", D), ("record_count", I),
    ("collection_date", DT), ("license_info", S), ("description", S)], not_null=("source_name",))
HEALTH_RECORD = _t("health_record", [
    ("health_data_id", S), ("customer_id", S), ("source_id", S), ("data_type", S), ("file_name", S),
    ("file_path", S), ("file_format", S), ("file_size_kb", D), ("diagnosis", S), ("disease_category", S),
    ("age", I), ("sex", S), ("collection_date", DT), ("ingestion_timestamp", TS),
    ("annotation_status", S), ("risk_level", S), ("notes_summary", S), ("data_quality_score", D),
    ("embedding_path", S), ("processed_flag", S)],
    not_null=("customer_id", "ingestion_timestamp"),
    defaults={"ingestion_timestamp": "run_ts", "processed_flag": "FALSE"})
HEALTH_FEATURE = _t("health_feature", [
    ("feature_id", S), ("health_data_id", S), ("feature_type", S), ("feature_name", S),
    ("feature_value", S), ("unit", S), ("extraction_method", S),
    ("embedding_vector", T.ArrayType(T.FloatType())), ("model_version", S), ("created_timestamp", TS)],
    not_null=("health_data_id", "feature_type", "created_timestamp"),
    defaults={"created_timestamp": "run_ts"})
INSURANCE_ACCOUNT = _t("insurance_account", [
    ("account_id", S), ("account_name", S), ("account_type", S), ("status", S), ("region", S)])
INSURANCE_ASSOCIATE = _t("insurance_associate", [
    ("associate_id", S), ("name", S), ("license_no", S), ("region", S), ("status", S)])
ACCOUNT_MEMBER = _t("account_member", [
    ("account_member_id", S), ("customer_id", S), ("account_id", S), ("role", S),
    ("start_date", DT), ("end_date", DT)], not_null=("customer_id", "account_id"))
INSURANCE_CONTRACT = _t("insurance_contract", [
    ("contract_id", S), ("customer_id", S), ("account_id", S), ("associate_id", S),
    ("contract_type", S), ("issue_date", DT), ("expiry_date", DT), ("premium_amount", D), ("status", S)],
    not_null=("customer_id",), checks=(("premium_amount", 0.0, None),))
CONTRACT_BENEFIT = _t("contract_benefit", [
    ("contract_benefit_id", S), ("contract_id", S), ("benefit_type", S), ("benefit_amount", D)])

# Tables the data model declares for the insurance side but no job reads yet.
ACCOUNT_ALIAS = _t("account_alias", [
    ("alias_id", S), ("account_id", S), ("alias_name", S), ("alias_type", S)])
BILLING_ACCOUNT = _t("billing_account", [
    ("billing_account_id", S), ("account_id", S), ("billing_address", S), ("invoice_cycle", S), ("status", S)])
MANAGER_CONTRACT = _t("manager_contract", [
    ("manager_contract_id", S), ("associate_id", S), ("account_id", S), ("sit_code", S),
    ("region", S), ("status", S)])
ACCOUNT_ADMIN = _t("account_admin", [
    ("account_admin_id", S), ("name", S), ("email", S), ("phone", S), ("department", S)])
CONTRACT_PREMIUM = _t("contract_premium", [
    ("contract_premium_id", S), ("contract_id", S), ("billing_cycle", S), ("premium_amount", D), ("status", S)])
ASSOCIATE_RELATIONSHIP = _t("associate_relationship", [
    ("relationship_id", S), ("parent_associate_id", S), ("child_associate_id", S), ("relation_type", S),
    ("start_date", DT), ("end_date", DT), ("status", S)])
ASSOCIATE_COMMISSION_BENEFICIARY = _t("associate_commission_beneficiary", [
    ("id", S), ("associate_id", S), ("beneficiary_customer_id", S), ("percentage_share", D),
    ("effective_date", DT), ("end_date", DT), ("status", S)], checks=(("percentage_share", 0.0, 100.0),))

CORE_TABLES = (PATIENT, DATA_SOURCE, HEALTH_RECORD, HEALTH_FEATURE, INSURANCE_ACCOUNT,
               INSURANCE_ASSOCIATE, ACCOUNT_MEMBER, INSURANCE_CONTRACT, CONTRACT_BENEFIT)
DECLARED_TABLES = (ACCOUNT_ALIAS, BILLING_ACCOUNT, MANAGER_CONTRACT, ACCOUNT_ADMIN, CONTRACT_PREMIUM,
                   ASSOCIATE_RELATIONSHIP, ASSOCIATE_COMMISSION_BENEFICIARY)
TABLES = {t.name: t for t in CORE_TABLES + DECLARED_TABLES}

# Declared foreign keys among the core tables: (child, column, parent, cascades on delete).
FOREIGN_KEYS = (
    ("health_record", "customer_id", "patient", True),
    ("health_record", "source_id", "data_source", False),
    ("health_feature", "health_data_id", "health_record", True),
    ("account_member", "customer_id", "patient", True),
    ("account_member", "account_id", "insurance_account", True),
    ("insurance_contract", "customer_id", "patient", False),
    ("insurance_contract", "account_id", "insurance_account", False),
    ("insurance_contract", "associate_id", "insurance_associate", False),
    ("contract_benefit", "contract_id", "insurance_contract", True),
)

# Maximum lengths in characters of text columns, by rule: key columns hold 20,
# the named columns below their declared size, any other text column 50, and
# free-text columns are unlimited.
_LEN_255 = {"file_name", "file_path", "storage_location", "embedding_path"}
_LEN_100 = {"source_name", "account_name", "name", "email", "diagnosis", "disease_category", "feature_name",
            "feature_value", "extraction_method", "license_info", "benefit_type"}
_LEN_20 = {"status", "phone", "format", "file_format", "data_type", "risk_level", "unit"}
_LEN_10 = {"processed_flag"}
_LEN_1 = {"gender", "sex"}
_UNLIMITED = {"notes_summary", "description"}


def max_length(table: Table, column: str):
    """Declared maximum length of a text column, or None when unlimited."""
    if column in _UNLIMITED:
        return None
    if column == table.key or column.endswith("_id"):
        return 20
    for size, names in ((255, _LEN_255), (100, _LEN_100), (20, _LEN_20), (10, _LEN_10), (1, _LEN_1)):
        if column in names:
            return size
    return 50


def init_tables(spark: SparkSession, location: str, tables=TABLES.values()) -> list:
    """Create each missing table as an empty Parquet folder with its fixed schema.

    Existing folders are left untouched.  Returns the names created.
    """
    created = []
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    for table in tables:
        path = f"{location.rstrip('/')}/{table.name}"
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(hconf)
        if fs.exists(hpath):
            continue
        spark.createDataFrame([], table.schema).write.parquet(path)
        created.append(table.name)
    return created
