import datetime as dt
import random

import numpy as np
import pytest

from clinseg.operators import trends, underwriting


def snapshot(spark, contracts, notes):
    contracts = spark.createDataFrame(contracts, "contract_id string, customer_id string, issue_date date")
    notes = spark.createDataFrame(notes, "customer_id string, collection_date date, age double, risk_score double")
    return {x.contract_id: tuple(x)[3:] for x in underwriting.underwriting_snapshot(contracts, notes).collect()}


def test_snapshot_knows_nothing_later(spark):
    day = dt.date
    notes = [("a", day(2020, 1, 1), 40.0, 0.2), ("a", day(2020, 3, 1), 41.0, 0.6), ("a", None, 1.0, 1.0), ("b", day(2020, 2, 1), 30.0, 0.5), ("b", day(2020, 2, 1), 32.0, 0.7)]
    contracts = [("1", "a", day(2020, 2, 1)), ("1", "a", day(2020, 2, 1)), ("2", "a", day(2019, 12, 31)), ("3", "a", None), ("4", "b", day(2020, 2, 1)), ("5", "c", day(2020, 2, 1)), ("6", "a", day(2021, 3, 1))]
    nothing = (0, None, None, None, None)
    assert snapshot(spark, contracts, notes) == {
        "1": (1, day(2020, 1, 1), 40.0, 0.2, 31), "2": nothing, "3": nothing, "4": (2, day(2020, 2, 1), 31.0, pytest.approx(0.6), 0), "5": nothing, "6": (2, day(2020, 3, 1), 41.0, 0.6, 365)}


def test_premiums_are_least_squares(spark):
    dice = random.Random(7)
    rows = []
    for i in range(300):
        kind = dice.choice(["Life", "life", "care", None])
        rows.append((str(i), kind, dice.choice([None, -5.0] + [dice.uniform(100, 900)] * 8), dice.uniform(20, 90), dice.random()))
    rows += [(f"few{i}", "few", 10.0 * i, float(i * i), 0.1 * i) for i in range(9)]
    rows += [(f"line{i}", "line", 10.0 * i, 3.0 * i, 0.1 * i) for i in range(20)]
    rows += [("unpriced", "unpriced", None, 50.0, 0.5), ("unknown", "life", 100.0, None, None)]

    def expected(factor=1, months=1):
        contracts = spark.createDataFrame([(i, kind, p and p * factor) for i, kind, p, _, _ in rows], "contract_id string, contract_type string, premium_amount double")
        known = spark.createDataFrame([(i, a and a * months, r) for i, _, _, a, r in rows], "contract_id string, age double, risk_score double")
        return {x.contract_id: (x.contract_type, x.fitted, x.expected_premium) for x in underwriting.risk_based_premiums(contracts, known).collect()}

    found = expected()
    assert set(found) == {i for i, kind, _, age, _ in rows if kind and age is not None}
    for kind in ("life", "care"):
        mine = [x for x in rows if (x[1] or "").lower() == kind and x[3] is not None]
        priced = [x for x in mine if x[2] is not None and x[2] >= 0]
        plane = np.linalg.lstsq(np.array([[1, x[3], x[4]] for x in priced]), np.array([x[2] for x in priced]), rcond=None)[0]
        for x in mine:
            assert found[x[0]] == (kind, len(priced), pytest.approx(plane @ [1, x[3], x[4]]))
    assert found["few3"] == ("few", 9, None) and found["line3"] == ("line", 20, None) and found["unpriced"] == ("unpriced", 0, None)
    doubled, by_month = expected(factor=2), expected(months=12)
    assert all(doubled[i][2] == (e and pytest.approx(2 * e)) and by_month[i][2] == (e and pytest.approx(e)) for i, (_, _, e) in found.items())


def test_new_records_go_to_the_nearest_segment(spark):
    runs = spark.createDataFrame([("r1",), ("r2",), ("empty",)], "run_id string")
    vectors = spark.createDataFrame([("a", 0.0, 0.0), ("b", 4.0, 0.0), ("c", 1.0, 0.0), ("tie", 2.0, 0.0)], "health_data_id string, x double, y double")
    labels = [(1, "r1", "overall", "a", 1), (2, "r1", "overall", "b", 1), (3, "r1", "overall", "b", 3), (4, "r2", "overall", "c", 0), (5, "r2", "department", "a", 0),
              (6, "empty", "overall", "deleted", 0), (7, "unknown", "overall", "a", 0), (8, "r1", "overall", "deleted", 2)]
    given = spark.createDataFrame(labels, "assignment_id long, run_id string, scope string, health_data_id string, cluster int")
    found = {(x.run_id, x.health_data_id): (x.cluster, x.distance) for x in trends.segment_new_records(given, runs, vectors, ["x", "y"]).collect()}
    assert found == {("r1", "c"): (1, 1.0), ("r1", "tie"): (1, 2.0), ("r2", "a"): (0, 1.0), ("r2", "b"): (0, 3.0), ("r2", "tie"): (0, 1.0)}


def test_symptom_pairs(spark):
    names = {"1": ["cough", "fever", "fever"], "2": ["fever", "cough"], "3": ["cough"], "4": ["rash", None], "orphan": ["rash", "cough"]}
    features = spark.createDataFrame([(i, "symptom", x) for i, found in names.items() for x in found] + [("3", "risk", "fever")], "health_data_id string, feature_type string, feature_name string")
    risks = spark.createDataFrame([("1", 0.5), ("2", None), ("3", 1.0), ("4", None)], "health_data_id string, risk_score double")
    assert [tuple(x) for x in trends.symptom_pairs(features, risks).collect()] == [("cough", "fever", 2, pytest.approx(4 / 3), 0.5)]
    assert trends.symptom_pairs(features.limit(0), risks).count() == 0
