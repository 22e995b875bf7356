"""Extraction and note-text jobs against plain-Python versions over the same tables.

The expected rows are computed row by row with Python's json module and
string methods, straight from the rules the jobs implement.
"""

import datetime as dt
import hashlib
import json
import os

import pandas as pd
import pytest

from clinseg.plans import catalog, extraction, lookups

SCALARS = [("Age", "demographic", "age", "years"), ("Gender", "demographic", "gender", None),
           ("Height", "demographic", "height", None), ("Weight", "demographic", "weight", None),
           ("diagnosis", "diagnosis", "primary_diagnosis", None), ("risk_score", "risk", "risk_score", "probability"),
           ("medical_department", "category", "medical_department", None)]
DEPARTMENTS = {"Cardiology", "Neurology", "Orthopedics / Musculoskeletal", "Pulmonology", "Gastroenterology",
               "Endocrinology", "Oncology", "Dermatology", "Infectious Diseases", "Psychiatry / Behavioral",
               "Obstetrics / Gynecology", "Radiology"}
RUN_TS = dt.datetime(2025, 1, 1)


def _compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _text(v):
    if isinstance(v, (list, dict)):
        return _compact(v)
    return str(v)


def _load(text):
    if text is None:
        return "call_failed", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "bad_json", None
    return ("ok", doc) if isinstance(doc, dict) else ("not_object", None)


def _table(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _responses(tables_dir):
    df = _table(tables_dir, "model_response").drop_duplicates("response_id")
    return [r._asdict() for r in df.itertuples(index=False)]


def _py(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _rows_for(hid, doc):
    rows = []
    for key, ftype, fname, unit in SCALARS:
        v = doc.get(key)
        if (key == "risk_score" and v is not None) or (key != "risk_score" and v):
            rows.append((hid, ftype, fname, _text(v), unit))
    sym = doc.get("symptoms")
    if isinstance(sym, dict):
        for k, v in sym.items():
            rows.append((hid, "symptom", k.lower().replace(" ", "_"), "None" if v is None else _text(v),
                         "severity_score"))
    return rows


def _fid(hid, ftype, fname, value):
    return hashlib.md5(f"{hid}_{ftype}_{fname}_{value}".encode("utf-8")).hexdigest()[:20]


def _chosen(tables_dir):
    best = {}
    for r in _responses(tables_dir):
        if _py(r["response"]) is None:
            continue
        key = (r["requested_at"], r["response_id"])
        if r["health_data_id"] not in best or key > best[r["health_data_id"]][0]:
            best[r["health_data_id"]] = (key, r)
    return {h: r for h, (_, r) in best.items()}


def _feature_rows(tables_dir, only=None):
    out = {}
    for hid, r in _chosen(tables_dir).items():
        if only is not None and hid not in only:
            continue
        status, doc = _load(r["response"])
        if status != "ok":
            continue
        for h, ftype, fname, value, unit in _rows_for(hid, doc):
            out[_fid(h, ftype, fname, value)] = (h, ftype, fname, value, unit, _py(r["model_version"]))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_parse_extraction(spark, tables_dir):
    got = {r.response_id: r for r in extraction.parse_extraction(spark, tables_dir).collect()}
    responses = _responses(tables_dir)
    assert len(got) == len(responses)
    for r in responses:
        status, doc = _load(_py(r["response"]))
        row = got[r["response_id"]]
        assert row.status == status
        if status != "ok":
            assert row.symptoms == {} and row.age is None
            continue
        for (key, *_), col in zip(SCALARS, ["age", "gender", "height", "weight", "diagnosis", "risk_score",
                                             "medical_department"]):
            assert row[col] == (None if doc.get(key) is None else _compact(doc[key])), (r, col)
        sym = doc.get("symptoms")
        assert row.symptoms == ({k: _compact(v) for k, v in sym.items()} if isinstance(sym, dict) else None)


def test_scalar_and_symptom_features(spark, tables_dir):
    expected = set()
    for r in _responses(tables_dir):
        status, doc = _load(_py(r["response"]))
        if status == "ok":
            expected |= {(r["response_id"],) + row for row in _rows_for(r["health_data_id"], doc)}
    cols = ["response_id", "health_data_id", "feature_type", "feature_name", "feature_value", "unit"]
    got = [tuple(r) for r in extraction.scalar_features(spark, tables_dir).select(*cols).collect()]
    got += [tuple(r) for r in extraction.symptom_features(spark, tables_dir).select(*cols).collect()]
    assert set(got) == expected


def test_feature_rows(spark, tables_dir):
    got = {r.feature_id: (r.health_data_id, r.feature_type, r.feature_name, r.feature_value, r.unit, r.model_version)
           for r in extraction.feature_rows(spark, tables_dir, RUN_TS).collect()}
    assert got == _feature_rows(tables_dir)


def test_extraction_contract_check(spark, tables_dir):
    expected = set()
    for r in _responses(tables_dir):
        status, doc = _load(_py(r["response"]))
        if status != "ok":
            continue
        rid, hid = r["response_id"], r["health_data_id"]
        risk = doc.get("risk_score")
        if risk is not None:
            if isinstance(risk, (int, float)) and not isinstance(risk, bool):
                if not 0 <= risk <= 1:
                    expected.add((rid, hid, "risk_range", "risk_score", _compact(risk)))
            else:
                expected.add((rid, hid, "risk_type", "risk_score", _compact(risk)))
        sym = doc.get("symptoms")
        if isinstance(sym, dict):
            for k, v in sym.items():
                if v is None:
                    continue
                if isinstance(v, (int, float)) and not isinstance(v, bool):
                    if not 0 <= v <= 1:
                        expected.add((rid, hid, "severity_range", k, _compact(v)))
                else:
                    expected.add((rid, hid, "severity_type", k, _compact(v)))
        dept = doc.get("medical_department")
        if dept is not None and dept not in DEPARTMENTS:
            expected.add((rid, hid, "department", "medical_department", _compact(dept)))
    got = {tuple(r) for r in extraction.extraction_contract_check(spark, tables_dir).collect()}
    assert got == expected


def test_extraction_status_counts(spark, tables_dir):
    counts = {}
    for r in _responses(tables_dir):
        key = (_py(r["model_version"]), _load(_py(r["response"]))[0])
        n, ids = counts.get(key, (0, set()))
        counts[key] = (n + 1, ids | {r["health_data_id"]})
    got = {(r.model_version, r.status): (r.n, r.records)
           for r in extraction.extraction_status_counts(spark, tables_dir).collect()}
    assert got == {k: (n, len(ids)) for k, (n, ids) in counts.items()}


def _note_texts(tables_dir):
    out = {}
    for r in _table(tables_dir, "note_files").itertuples(index=False):
        if not r.path.endswith(".json"):
            continue
        body = r.body[1:] if r.body.startswith("\ufeff") else r.body
        try:
            doc = json.loads(body)
        except ValueError:
            out[r.path] = ("bad_json", None)
            continue
        if not isinstance(doc, dict):
            out[r.path] = ("not_object", None)
        elif "text" not in doc:
            out[r.path] = ("ok", "")
        elif doc["text"] is None:
            out[r.path] = ("null_text", None)
        elif isinstance(doc["text"], str):
            out[r.path] = ("ok", doc["text"])
        else:
            out[r.path] = ("text_not_string", None)
    return out


def _blank(text):
    return all(ch.isspace() and ch not in "\x1c\x1d\x1e\x1f" for ch in text)


def test_note_text_load_and_blank_notes(spark, tables_dir):
    expected = _note_texts(tables_dir)
    got = {r.path: (r.status, r.text) for r in catalog.note_text_load(spark, tables_dir).collect()}
    assert got == expected
    kept = {r.path: r.text for r in catalog.drop_blank_notes(spark, tables_dir).collect()}
    assert kept == {p: t for p, (s, t) in expected.items() if s == "ok" and not _blank(t)}


def _pending(tables_dir):
    rec = _table(tables_dir, "health_record")
    have = set(_table(tables_dir, "health_feature").health_data_id)
    rec = rec[(rec.data_type == "clinical_note") & ~rec.health_data_id.isin(have)]
    return dict(zip(rec.health_data_id, rec.file_path))


def test_stuck_notes(spark, tables_dir):
    pending = _pending(tables_dir)
    per = {}
    for r in _responses(tables_dir):
        if r["health_data_id"] in pending:
            per.setdefault(r["health_data_id"], []).append(r)
    expected = {}
    for hid, rows in per.items():
        statuses = [(_load(_py(x["response"]))[0], x) for x in rows]
        last_status, last = max(statuses, key=lambda sx: (sx[1]["requested_at"], sx[1]["response_id"]))
        expected[hid] = (len(rows), sum(s != "ok" for s, _ in statuses), last_status,
                         last["requested_at"].to_pydatetime())
    got = {r.health_data_id: (r.attempts, r.failed, r.last_status, r.last_at)
           for r in extraction.stuck_notes(spark, tables_dir).collect()}
    assert got == expected


def _too_long(rows):
    return any(len(fname) > 100 or len(value) > 100 or len(ftype) > 50 for _, ftype, fname, value, _, _ in rows)


def test_insert_new_features(spark, tables_dir):
    rows = _feature_rows(tables_dir)
    by_record = {}
    for fid, row in rows.items():
        by_record.setdefault(row[0], []).append(row)
    rejected = {h for h, rs in by_record.items() if _too_long(rs)}
    existing = set(_table(tables_dir, "health_feature").feature_id)
    expected = {fid for fid, row in rows.items() if row[0] not in rejected and fid not in existing}
    got = {r.feature_id for r in extraction.insert_new_features(spark, tables_dir, RUN_TS).collect()}
    assert got == expected


def test_extract_note_features(spark, tables_dir):
    pending = _pending(tables_dir)
    texts = _note_texts(tables_dir)
    readable = {h for h, p in pending.items()
                if p in texts and texts[p][0] == "ok" and not _blank(texts[p][1])}
    rows = _feature_rows(tables_dir, only=readable)
    by_record = {}
    for fid, row in rows.items():
        by_record.setdefault(row[0], []).append(row)
    rejected = {h for h, rs in by_record.items() if _too_long(rs)}
    existing = set(_table(tables_dir, "health_feature").feature_id)
    expected = {fid: row for fid, row in rows.items() if row[0] not in rejected and fid not in existing}
    got = {r.feature_id: (r.health_data_id, r.feature_type, r.feature_name, r.feature_value, r.unit, r.model_version)
           for r in extraction.extract_note_features(spark, tables_dir, RUN_TS).collect()}
    assert got == expected
    assert all(r.created_timestamp == RUN_TS for r in extraction.extract_note_features(spark, tables_dir, RUN_TS)
               .select("created_timestamp").distinct().collect())


def test_pending_limit_takes_lowest_ids(spark, tables_dir):
    ids = sorted(_pending(tables_dir))[:25]
    got = [r.health_data_id for r in lookups.pending_notes(spark, tables_dir, limit=25).collect()]
    assert sorted(got) == ids
