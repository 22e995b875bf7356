"""Parsing model answers and note bodies, and turning answers into feature rows.

All responses and note bodies below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import Row

from clinseg.functions.pyjson import note_body_text, parse_response_text
from clinseg.operators import extraction as ex

RUN_TS = dt.datetime(2025, 1, 1)


def _responses(spark, texts):
    rows = [Row(response_id=i, health_data_id=f"H{i}", requested_at=dt.datetime(2024, 1, 1, 0, 0, i),
                model_version="m", response=t, error=None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "response_id long, health_data_id string, requested_at timestamp_ntz, "
                                       "model_version string, response string, error string")


def test_parse_status_and_compact_values():
    assert parse_response_text(None)[0] == "call_failed"
    assert parse_response_text("")[0] == "bad_json"
    assert parse_response_text('{"Age": "4"')[0] == "bad_json"
    assert parse_response_text('```json\n{"Age": 1}\n```')[0] == "bad_json"
    assert parse_response_text('[{"Age": "4"}]')[0] == "not_object"
    status, age, *_rest, symptoms = parse_response_text('{"Age": 45, "Age": "46", "symptoms": {"A": 0.80, "B": null}}')
    assert status == "ok" and age == '"46"'
    assert symptoms == '{"A":"0.8","B":"null"}'
    assert parse_response_text('{"symptoms": ["x"]}')[-1] is None


def test_note_body_statuses():
    assert note_body_text("\ufeff" + '{"text": "hi"}') == ("ok", "hi")
    assert note_body_text('{"customer_id": "C"}') == ("ok", "")
    assert note_body_text('{"text": null}') == ("null_text", None)
    assert note_body_text("") == ("bad_json", None)
    assert note_body_text('{"text": "a", ') == ("bad_json", None)
    assert note_body_text('[{"text": "a"}]') == ("not_object", None)
    assert note_body_text('{"text": "a", "text": "b"}') == ("ok", "b")


def test_scalar_feature_emit_rules(spark):
    parsed = ex.parse_extraction(_responses(spark, [
        '{"Age": 0, "Gender": "", "risk_score": 0}',
        '{"Age": "0", "Gender": false, "Height": [], "Weight": {}, "diagnosis": "D", "risk_score": 1e-05}',
        '{"Age": 45.0, "Gender": true, "risk_score": 0.0001, "medical_department": "Cardiology"}',
    ]))
    rows = {(r.health_data_id, r.feature_name): r.feature_value
            for r in ex.scalar_features(parsed).collect()}
    assert rows == {
        ("H0", "risk_score"): "0",
        ("H1", "age"): "0", ("H1", "primary_diagnosis"): "D", ("H1", "risk_score"): "1e-05",
        ("H2", "age"): "45.0", ("H2", "gender"): "True", ("H2", "risk_score"): "0.0001",
        ("H2", "medical_department"): "Cardiology",
    }


def test_symptom_rows(spark):
    parsed = ex.parse_extraction(_responses(spark, [
        '{"symptoms": {"Chest Pain": 0.80, "cough": null, "Head\\tache": "bad"}}', '{"symptoms": ["x"]}']))
    rows = {(r.feature_name, r.feature_value) for r in ex.symptom_features(parsed).collect()}
    assert rows == {("chest_pain", "0.8"), ("cough", "None"), ("head\tache", "bad")}


def test_feature_ids_and_dedup(spark):
    responses = _responses(spark, ['{"risk_score": 0.7, "symptoms": {"Fever": 0.5, "fever": 0.5}}']).selectExpr(
        "response_id", "'H1' AS health_data_id", "requested_at", "model_version", "response", "error")
    rows = ex.feature_rows(responses, RUN_TS).collect()
    by_name = {r.feature_name: r for r in rows}
    assert by_name["risk_score"].feature_id == "fe8a0c4dc91ae12d5dfa"
    assert len([r for r in rows if r.feature_name == "fever"]) == 1
    assert all(r.created_timestamp == RUN_TS for r in rows)


def test_chosen_response_is_latest_non_null(spark):
    rows = [
        Row(response_id=1, health_data_id="H", requested_at=dt.datetime(2024, 1, 2), model_version="a",
            response='{"Age": "1"}', error=None),
        Row(response_id=2, health_data_id="H", requested_at=dt.datetime(2024, 1, 3), model_version="b",
            response=None, error="timeout"),
        Row(response_id=3, health_data_id="H", requested_at=dt.datetime(2024, 1, 2), model_version="c",
            response='{"Age": "3"}', error=None),
        Row(response_id=3, health_data_id="H", requested_at=dt.datetime(2024, 1, 2), model_version="c",
            response='{"Age": "3"}', error=None),
    ]
    schema = ("response_id long, health_data_id string, requested_at timestamp_ntz, model_version string, "
              "response string, error string")
    chosen = ex.chosen_responses(spark.createDataFrame(rows, schema)).collect()
    assert [r.response_id for r in chosen] == [3]


def test_contract_check_rules(spark):
    parsed = ex.parse_extraction(_responses(spark, [
        '{"risk_score": 1.2, "symptoms": {"a": 1, "b": 1.5, "c": "x", "d": null}, "medical_department": "cardiology"}',
        '{"risk_score": "0.5", "medical_department": "Cardiology"}',
        '{"risk_score": 0, "medical_department": 3}',
    ]))
    got = {(r.health_data_id, r.rule, r.field) for r in ex.extraction_contract_check(parsed).collect()}
    assert got == {
        ("H0", "risk_range", "risk_score"), ("H0", "severity_range", "b"), ("H0", "severity_type", "c"),
        ("H0", "department", "medical_department"),
        ("H1", "risk_type", "risk_score"),
        ("H2", "department", "medical_department"),
    }
