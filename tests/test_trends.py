import datetime as dt
import itertools
import json
import random

import pytest

from clinseg.operators import trends
from clinseg.operators.extraction import parse_extraction
from clinseg.plans import extraction, monitoring


def answers(response):
    """Fields and values of one usable answer whose values are texts or numbers, or null if it isn't usable."""
    try:
        found = json.loads(response)
    except (TypeError, ValueError):
        return None
    found = {key.lower(): value for key, value in found.items()}
    values = {name: found.get(key) for name, key in (("age", "age"), ("gender", "gender"), ("primary_diagnosis", "diagnosis"))}
    symptoms = {x.lower().replace(" ", "_") for x in found.get("symptoms") or {}}
    risk = found.get("risk_score")
    return {k: str(v) if v else None for k, v in values.items()} | {"symptoms": symptoms or None, "risk_score": None if risk is None else str(risk)}


def test_versions_are_compared_field_by_field(spark):
    dice = random.Random(1)
    rows = []  # made-up answers, some of them no JSON
    for i in range(400):
        names = dice.sample(["Chest pain", "Cough", "fever"], dice.randint(0, 3))
        answer = {"Age": dice.choice([40, "40", 0, None]), "Gender": dice.choice(["Male", ""]), "diagnosis": dice.choice(["Flu", "Asthma", None]), "symptoms": dict.fromkeys(names, 0.5), "risk_score": dice.choice([0, 0.5, None])}
        response = dice.choice([json.dumps(answer)] * 8 + [None, "{"])
        rows.append((i, f"r{dice.randint(0, 40)}", dt.datetime(2024, 1, dice.randint(1, 5)), dice.choice(["v1", "v2", "v10", None]), response, None))
    table = spark.createDataFrame(rows + rows[:30], "response_id long, health_data_id string, requested_at timestamp_ntz, model_version string, response string, error string")
    found = {(x.version_a, x.version_b, x.field): x for x in trends.model_version_comparison(parse_extraction(table)).collect()}

    latest = {}
    for response_id, record, at, version, response, _ in sorted(rows, key=lambda x: (x[2], x[0])):
        if version and answers(response):
            latest[version, record] = answers(response)
    for a, b in itertools.combinations(sorted({version for version, _ in latest}), 2):
        both = [(latest[a, r], latest[b, r]) for version, r in latest if version == a and (b, r) in latest]
        for field in ("age", "gender", "primary_diagnosis", "symptoms", "risk_score"):
            row, pairs = found[a, b, field], [(x[field], y[field]) for x, y in both]
            assert row.records == len(both) == row.same + row.different + row.only_a + row.only_b + row.neither
            assert row.same == sum(x is not None and x == y for x, y in pairs)
            assert row.only_a == sum(x is not None and y is None for x, y in pairs)
            assert row.neither == sum(x is None and y is None for x, y in pairs)
    assert len(found) == 3 * 8


def test_risk_trend(spark):
    def trend(rows):
        return {x.customer_id: x for x in trends.patient_risk_trend(spark.createDataFrame(rows, "customer_id string, collection_date date, risk_score double")).collect()}

    day = dt.date(2020, 1, 1)
    rows = [("a", day, 0.2), ("a", dt.date(2020, 12, 31), 0.4), ("b", day, 0.5), ("b", day, 0.7), ("c", day, 0.1), ("c", None, 0.9), ("d", day, None)]
    rows += [("e", day, 0.3), ("e", dt.date(2021, 1, 1), 0.3), ("f", day, 0.1), ("f", day, 0.3), ("f", dt.date(2020, 1, 3), 0.4), ("f", dt.date(2020, 1, 2), 0.9)]
    found = trend(rows)
    assert set(found) == {"a", "e", "f"}
    assert found["a"].slope_per_year == pytest.approx(0.2) and found["e"].slope_per_year == 0
    assert (found["f"].dates, found["f"].first_risk, found["f"].last_risk) == (3, pytest.approx(0.2), 0.4)
    later = trend([(c, d and d + dt.timedelta(days=1000), r) for c, d, r in rows[::-1]])
    for customer, row in found.items():
        assert later[customer].slope_per_year == pytest.approx(row.slope_per_year)
        assert later[customer].first_risk == pytest.approx(row.first_risk)


def test_inertia(spark):
    runs = spark.createDataFrame([("r1", 1), ("r2", None)], "run_id string, seed int").selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' started_at", "'m' model_version")
    vectors = spark.createDataFrame([("overall", None, "a", 0.0, 1e6), ("overall", None, "b", 2.0, 1e6), ("overall", None, "c", 9.0, 1e6), ("department", "D", "a", 1.0, 1.0)],
                                    "scope string, medical_department string, health_data_id string, x double, y double")

    def inertia(clusters):
        labels = [(1, "r1", "overall", "a", clusters[0]), (2, "r1", "overall", "b", clusters[1]), (3, "r1", "overall", "b", clusters[0]), (4, "r1", "overall", "c", clusters[1]),
                  (5, "r1", "department", "a", 0), (6, "unknown", "overall", "a", 0), (7, "r2", "overall", "missing", 0), (8, "r2", "other", "a", 0)]
        given = spark.createDataFrame(labels, "assignment_id long, run_id string, scope string, health_data_id string, cluster int")
        return {(x.run_id, x.scope, x.cluster): (x.n, x.inertia) for x in trends.segment_inertia(given, runs, vectors, ["x", "y"]).collect()}

    assert inertia((0, 1)) == {("r1", "overall", 0): (2, 2.0), ("r1", "overall", 1): (1, 0.0), ("r1", "department", 0): (1, 0.0)}
    assert inertia((3, 2)) == {("r1", "overall", 3): (2, 2.0), ("r1", "overall", 2): (1, 0.0), ("r1", "department", 0): (1, 0.0)}


def test_comparison_reads_the_tables(spark, sf):
    for row in monitoring.model_version_comparison(spark, sf).collect():
        assert row.version_a < row.version_b and row.records == row.same + row.different + row.only_a + row.only_b + row.neither


def test_accuracy_counts_values(spark, tmp_path):
    def echo():
        return lambda prompts: [x.split("Note:\n", 1)[1] for x in prompts]

    # made-up notes that are their own answers
    answer = lambda **fields: json.dumps(fields)
    notes = [
        (1, answer(Age=40, Gender="Male", symptoms={"Chest pain": 0.5, "cough": None}), dt.datetime(2024, 1, 1), "40", "male", ["chest pain", "fever"]),
        (2, answer(Age=41), dt.datetime(2024, 1, 1), "14", None, []),
        (3, "no answer", dt.datetime(2024, 1, 1), "7", "female", None),
        (4, answer(Age=9), None, None, None, None),
    ]
    rows = [(i, note, at, age, gender, None, None, symptoms, None, None) for i, note, at, age, gender, symptoms in notes]
    spark.createDataFrame(rows, "note_id long, note string, reviewed_at timestamp_ntz, age string, gender string, height string, weight string, "
                          "symptoms array<string>, diagnosis string, medical_department string").write.parquet(f"{tmp_path}/reviewed_note.parquet")
    found = {x.field: (x.notes, x.expected, x.answered, x.correct) for x in extraction.extraction_accuracy(spark, str(tmp_path), echo, "echo").collect()}
    assert found["age"] == (3, 3, 2, 1) and found["gender"] == (3, 2, 1, 1) and found["symptoms"] == (3, 2, 2, 1) and found["height"] == (3, 0, 0, 0)


def test_offline_rules_are_scored(spark, sf):
    found = {x.field: x for x in extraction.extraction_accuracy(spark, sf).collect()}
    print({k: (round(v.precision or 0, 2), round(v.recall or 0, 2)) for k, v in found.items()})
    assert set(found) == {"age", "gender", "height", "weight", "primary_diagnosis", "medical_department", "symptoms"}
    assert all(0 <= x.correct <= min(x.expected, x.answered) for x in found.values()) and found["age"].correct > 0
