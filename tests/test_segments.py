"""Matrix, z-scores, k-means and report tables on small hand-made inputs."""

import datetime as dt
import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from clinseg import schemas
from clinseg.operators import maintenance as mt
from clinseg.operators import matrix as mx
from clinseg.operators import preprocess as pp
from clinseg.operators import reports as rp

TS = dt.datetime(2024, 1, 1)


def _features(spark, rows):
    return spark.createDataFrame([Row(feature_id=f"F{i}", health_data_id=h, feature_type=t, feature_name=n,
                                      feature_value=v, created_timestamp=TS) for i, (h, t, n, v) in enumerate(rows)])


def _records(spark, ids, category=None):
    return spark.createDataFrame([Row(health_data_id=h, customer_id="C" + h, disease_category=category,
                                      annotation_status=None, data_quality_score=None) for h in ids],
                                 "health_data_id string, customer_id string, disease_category string, "
                                 "annotation_status string, data_quality_score double")


def test_feature_matrix_numeric_rules(spark):
    feats = _features(spark, [
        ("A", "demographic", "age", "45"), ("B", "demographic", "age", "45."), ("C", "demographic", "age", "45 years"),
        ("D", "demographic", "age", "-1"), ("E", "demographic", "age", ".5"), ("F", "demographic", "age", "9"),
        ("F", "symptom", "age", "45"), ("A", "demographic", "gender", "MALE"), ("B", "demographic", "gender", "Female"),
        ("C", "demographic", "gender", "M"), ("G", "symptom", "cough", "0.5"), ("Z", "demographic", "age", "3"),
    ])
    m = {r.health_data_id: r for r in mx.feature_matrix(_records(spark, "ABCDEFG"), feats).collect()}
    assert [m[h].age for h in "ABCDEF"] == [45.0, 45.0, None, None, None, 45.0]
    assert [m[h].gender_encoded for h in "ABCD"] == [1, 0, -1, None]
    assert m["G"].age is None and "Z" not in m


def test_department_matrix_requires_department(spark):
    feats = _features(spark, [("A", "category", "medical_department", "Neurology"),
                              ("A", "category", "medical_department", "Cardiology"),
                              ("B", "symptom", "cough", "1"), ("B", "demographic", "age", "50")])
    rows = mx.department_matrix(_records(spark, "AB"), feats).collect()
    assert [(r.health_data_id, r.medical_department) for r in rows] == [("A", "Neurology")]


def test_standardize_laws(spark):
    df = spark.createDataFrame([Row(health_data_id="a", age=1.0, risk_score=5.0, gender_encoded=1, department_encoded=0),
                                Row(health_data_id="b", age=3.0, risk_score=5.0, gender_encoded=1, department_encoded=0)])
    rows = {r.health_data_id: r for r in pp.standardize(df).collect()}
    assert (rows["a"].z_age, rows["b"].z_age) == (-1.0, 1.0)
    assert (rows["a"].z_risk, rows["b"].z_risk) == (0.0, 0.0)


def test_category_codes_sorted_case_sensitive(spark):
    df = spark.createDataFrame([Row(health_data_id=str(i), disease_category=c)
                                for i, c in enumerate(["b", "B", "a", "Unknown", "b"])])
    got = {r.health_data_id: r.department_encoded for r in pp.category_codes(df).collect()}
    assert got == {"0": 3, "1": 0, "2": 2, "3": 1, "4": 3}


def _fixed_point(rows, feats, group=None):
    by_group = {}
    for r in rows:
        by_group.setdefault(r[group] if group else None, []).append(r)
    for members in by_group.values():
        cents = {}
        for r in members:
            cents.setdefault(r.cluster, []).append([r[f] for f in feats])
        means = {c: [sum(x) / len(v) for x in zip(*v)] for c, v in cents.items()}
        for r in members:
            d = {c: sum((r[f] - m[i]) ** 2 for i, f in enumerate(feats)) for c, m in means.items()}
            assert d[r.cluster] <= min(d.values()) * (1 + 1e-6) + 1e-12
    return by_group


def test_histogram_constant_and_closed_last_bin(spark):
    df = spark.createDataFrame([Row(cluster=0, v=3.0)] * 3 + [Row(cluster=1, v=0.0), Row(cluster=1, v=1.0)])
    rows = rp.histogram(df, "v").collect()
    c0 = {r.bin: r for r in rows if r.cluster == 0}
    assert len(c0) == 20 and c0[11].n == 3 and c0[1].bin_lo == 2.5 and math.isclose(c0[20].bin_hi, 3.5)
    c1 = {r.bin: r.n for r in rows if r.cluster == 1}
    assert c1[1] == 1 and c1[20] == 1 and sum(c1.values()) == 2


def test_boxplot_example(spark):
    df = spark.createDataFrame([Row(department="D", cluster=0, risk_score=float(v)) for v in (1, 2, 4, 10)])
    r = rp.department_risk_boxplot(df).first()
    assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.n_outliers, r.n) == (1.75, 3.0, 5.5, 1.0, 10.0, 0, 4)


def test_department_summary_unweighted(spark):
    stats = spark.createDataFrame([Row(department="D", cluster=0, count=1, avg_age=10.0, avg_risk=0.2),
                                   Row(department="D", cluster=1, count=3, avg_age=20.0, avg_risk=0.8)])
    r = rp.department_summary(stats).first()
    assert (r.n, r.avg_risk, r.avg_age) == (4, 0.5, 15.0)


def test_department_counts_null_cells(spark):
    df = spark.createDataFrame([Row(department="D", cluster=0, age=1.0, risk_score=0.1),
                                Row(department="D", cluster=2, age=3.0, risk_score=0.3)])
    got = {r.cluster: r.n for r in rp.department_cluster_counts(df).collect()}
    assert got == {0: 1, 1: None, 2: 1, 3: None}


def test_round_half_even_on_binary_value(spark):
    import numpy as np
    from clinseg.functions.columns import round_half_even
    values = [0.125, 2.675, 0.375, 1.005, 0.5549999, -0.125, 12.345, 0.0]
    got = spark.range(1).select(*[round_half_even(F.lit(v), 2).alias(f"v{i}") for i, v in enumerate(values)]).first()
    assert list(got) == [float(np.round(v, 2)) for v in values]


def test_cascade_delete_blocks_and_cascades(spark):
    patients = spark.createDataFrame([Row(customer_id="C1"), Row(customer_id="C2"), Row(customer_id="C3")])
    records = spark.createDataFrame([Row(health_data_id="H1", customer_id="C1"), Row(health_data_id="H2", customer_id="C2")])
    features = spark.createDataFrame([Row(feature_id="F1", health_data_id="H1"), Row(feature_id="F1", health_data_id="H1"),
                                      Row(feature_id="F2", health_data_id="H2")])
    members = spark.createDataFrame([Row(account_member_id="M1", customer_id="C1", account_id="A")])
    contracts = spark.createDataFrame([Row(contract_id="K1", customer_id="C2")])
    benefits = spark.createDataFrame([Row(contract_benefit_id="B1", contract_id="K1")])
    report, survivors = mt.cascade_delete(["C1", "C2", "C9"], patients, records, features, members, contracts, benefits)
    got = {(r.table_name, r.row_key, r.outcome) for r in report.collect()}
    assert got == {("patient", "C1", "deleted"), ("health_record", "H1", "deleted"), ("health_feature", "F1", "deleted"),
                   ("account_member", "M1", "deleted"), ("patient", "C2", "blocked")}
    left = {r.health_data_id for r in survivors["health_feature"].collect()}
    assert left == {"H2"}


def test_cascade_delete_does_not_sort_features(spark):
    tables = [spark.createDataFrame([], schemas.TABLES[x].schema) for x in
              ("patient", "health_record", "health_feature", "account_member", "insurance_contract", "contract_benefit")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if many records were deleted
    try:
        report, survivors = mt.cascade_delete(["C1"], *tables)
        plans = [x._jdf.queryExecution().sparkPlan().toString() for x in (report, survivors["health_feature"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for plan in plans:
        assert "ShuffledHashJoin [health_data_id" in plan and "SortMergeJoin [health_data_id" not in plan


def test_constraint_audit_checks(spark):
    contracts = spark.createDataFrame(
        [Row(contract_id="K1", customer_id="C", premium_amount=-1.0), Row(contract_id="K2", customer_id="C", premium_amount=0.0),
         Row(contract_id="K3", customer_id=None, premium_amount=None), Row(contract_id="K3", customer_id=None, premium_amount=None)],
        "contract_id string, customer_id string, premium_amount double")
    got = {(r.rule, r.column_name, r.row_key, r.n) for r in mt.constraint_audit({"insurance_contract": contracts}).collect()}
    assert got == {("check", "premium_amount", "K1", 1), ("not_null", "customer_id", "K3", 2), ("pk", "contract_id", "K3", 2)}


def test_one_pass_measures_equal_both_matrices(spark, sf):
    from clinseg.sources.tables import Tables

    t = Tables(spark, sf)
    measures = mx.record_measures(t.health_record, t.health_feature)
    for combined, separate in ((mx.feature_matrix_of(measures), mx.feature_matrix(t.health_record, t.health_feature)),
                               (mx.department_matrix_of(measures),
                                mx.department_matrix(t.health_record, t.health_feature))):
        assert combined.columns == separate.columns
        assert combined.exceptAll(separate).count() == 0 and separate.exceptAll(combined).count() == 0
