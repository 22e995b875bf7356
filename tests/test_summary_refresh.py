import datetime as dt

import pytest

from clinseg.operators.matrix import patient_symptom_summary, summary_of
from clinseg.plans.summary import refresh_summary, store_summary
from clinseg.sources.tables import Tables


def rows(table):
    return {x.customer_id: (x.symptom_count, None if x.avg_risk_score is None else pytest.approx(x.avg_risk_score), x.last_update) for x in table.collect()}


def test_refreshes_give_the_whole_summary(spark, sf, tmp_path):
    t = Tables(spark, sf)
    parts = [t.health_feature.filter(f"abs(xxhash64(feature_id)) % 3 = {i}") for i in range(3)]
    stored = store_summary(t.health_record, parts[0], f"{tmp_path}/0")
    for i in (1, 2):
        refresh_summary(stored, t.health_record, parts[i], f"{tmp_path}/{i}").count()
        stored = spark.read.parquet(f"{tmp_path}/{i}")
    whole = rows(patient_symptom_summary(t.health_record, t.health_feature))
    assert rows(summary_of(stored)) == whole
    assert refresh_summary(stored, t.health_record, t.health_feature.limit(0), f"{tmp_path}/3").count() == 0
    assert rows(summary_of(spark.read.parquet(f"{tmp_path}/3"))) == whole


def test_old_and_new_risk(spark, tmp_path):
    records = spark.createDataFrame([("r", "c"), ("s", "c"), ("t", "other")], "health_data_id string, customer_id string")
    feature = lambda record, value: (record, "risk", value, dt.datetime(2024, 1, 1))
    schema = "health_data_id string, feature_type string, feature_value string, created_timestamp timestamp_ntz"
    stored = store_summary(records, spark.createDataFrame([feature("r", "0.2"), feature("s", "0.4")], schema), f"{tmp_path}/before")
    new = spark.createDataFrame([feature("r", "0.9"), feature("unknown", "1")], schema)
    (row,) = refresh_summary(stored, records, new, f"{tmp_path}/after").collect()
    assert (row.customer_id, row.new_rows, row.old_risk, row.avg_risk_score) == ("c", 1, pytest.approx(0.3), pytest.approx(0.5))
