"""Repeated ids, stopped batches and failed reports, on rows made up for the tests."""

import datetime
import hashlib
import json
import logging

import pytest

from clinseg.functions.pyjson import parse_response_text
from clinseg.operators.extraction import feature_rows
from clinseg.plans.catalog import CATALOG_TABLES, catalog_notes
from clinseg.plans.extraction import extract_note_features
from clinseg.plans.publish import publish
from clinseg.sources.tables import appendable_catalog
from clinseg.streaming.notes_stream import notes_batch

NOW = datetime.datetime(2024, 5, 1)
RESPONSES = "response_id long, health_data_id string, requested_at timestamp_ntz, model_version string, response string, error string"


def test_one_row_per_feature_id(spark):
    answer = json.dumps({"symptoms": {"pain": "mild_x", "pain mild": "x"}})
    rows = feature_rows(spark.createDataFrame([(1, "r", NOW, "m", answer, None)], RESPONSES), NOW).collect()
    assert [r.feature_value for r in rows if r.feature_type == "symptom"] == ["mild_x"]


@pytest.mark.parametrize("value", ["NaN", "Infinity", "-Infinity"])
def test_bare_constants_are_not_json(value):
    assert parse_response_text(f'{{"Age": {value}}}')[0] == "bad_json"


def test_stopped_batch_loses_nothing(spark, sf, tmp_path, monkeypatch):
    path, body = "clinical_notes/CUST_000007_note_20200102.json", json.dumps({"text": "A made-up note."})
    batch = spark.createDataFrame([(path, len(body), NOW, body)], "path string, length long, modified_at timestamp_ntz, body string")
    record = hashlib.md5(path.encode()).hexdigest()[:20]
    responses = spark.createDataFrame([(1, record, NOW, "m", '{"Age": 44, "symptoms": {"cough": 0.5}}', None)], RESPONSES)

    def rows(work, stop):
        tables = appendable_catalog(spark, sf, work, (*CATALOG_TABLES, "health_feature"))
        run = notes_batch(tables, responses, work, NOW, NOW.date())
        if stop:
            with monkeypatch.context() as patch, pytest.raises(RuntimeError):
                patch.setattr(tables["health_feature"], "append", lambda rows: (_ for _ in ()).throw(RuntimeError("stopped")))
                run(batch, 0)
            assert tables["health_record"].appended().count() == 1
        run(batch, 0)
        run(batch, 0)
        answers = spark.read.parquet(f"{work}/batches/0/raw_responses").count()
        return sorted(r.feature_id for r in tables["health_feature"].appended().collect()), tables["health_record"].appended().count(), answers

    unbroken = rows(f"{tmp_path}/a", stop=False)
    assert len(unbroken[0]) >= 2 and unbroken[1:] == (1, 1)
    assert rows(f"{tmp_path}/b", stop=True) == unbroken


def test_failed_reports_are_counted(spark, tmp_path, caplog):
    good, bad = spark.range(3), spark.range(3).selectExpr("raise_error('no such luck') as x")
    with caplog.at_level(logging.INFO, "clinseg.plans.publish"):
        manifest = publish(spark, {"good": good, "bad": bad}, str(tmp_path), NOW)
    assert {r.report: r.ok for r in manifest.collect()} == {"good": True, "bad": False}
    assert "published 1 reports" in caplog.text and "1 failed" in caplog.text and "no such luck" in caplog.text


def test_runs_share_a_store(spark, data_dir, tmp_path):
    def client():  # a stand-in for a model: the same made-up answer for every note
        return lambda prompts: ['{"Age": 44, "risk_score": 0.25}' for _ in prompts]

    small, store = f"{data_dir}/sf0.001", str(tmp_path)
    new = {r.health_data_id for r in catalog_notes(spark, small, store=store).collect()}
    assert new and catalog_notes(spark, small, store=store).count() == 0
    rows = extract_note_features(spark, small, store=store, client_factory=client, model_version="fixed").collect()
    asked = [r for r in rows if r.model_version == "fixed"]
    assert new & {r.health_data_id for r in asked} and {r.feature_value for r in asked} == {"44", "0.25"}
    again = extract_note_features(spark, small, store=store, client_factory=client, model_version="fixed")
    assert again.count() == 0
