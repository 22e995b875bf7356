"""JSON parsing with Python's JSON typing, as Arrow-batched pandas UDFs.

Which feature rows exist, and their content-hashed ids, depend on Python's
reading of a JSON document: a repeated key keeps its last value, ``1`` and
``1.0`` stay apart, ``0.0001`` and ``1e-05`` print differently, and a document
must be exactly one value.  Spark's JSON readers differ on each point (maps
keep repeated keys, variants fold ``1.0`` into ``1``, doubles print as
``1.0E-5``), so the parse itself runs in Python, batch by batch over Arrow;
every step after it (explode, format, hash, join) is a built-in expression.

Values are handed back as compact JSON text, which Spark then formats.
"""

from __future__ import annotations

import json

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALAR_KEYS = ("Age", "Gender", "Height", "Weight", "diagnosis", "risk_score", "medical_department")
SCALAR_COLUMNS = ("age", "gender", "height", "weight", "diagnosis", "risk_score", "medical_department")

RESPONSE_STRUCT = T.StructType(
    [T.StructField("status", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in SCALAR_COLUMNS]
    + [T.StructField("symptoms_json", T.StringType())]
)

BODY_STRUCT = T.StructType([T.StructField("status", T.StringType()), T.StructField("text", T.StringType())])


def compact(value) -> str:
    """Compact JSON text of a decoded value (Unicode kept, floats in shortest round-trip form).

    A lone surrogate (from a '\\ud800' escape) cannot travel as UTF-8, so such a
    value keeps its escapes instead.
    """
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        text = json.dumps(value, separators=(",", ":"), ensure_ascii=True)
    return text


def _utf8_safe(text: str) -> str:
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "replace").decode("utf-8")


def _no_constant(name):
    raise ValueError(f"{name} is not JSON")


def _load(text):
    try:
        return True, json.loads(text, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False, None


def parse_response_text(text):
    """(status, seven field texts, symptoms as a JSON object of field texts) for one response."""
    empty = (None,) * len(SCALAR_KEYS)
    if text is None:
        return ("call_failed",) + empty + ("{}",)
    ok, doc = _load(text)
    if not ok:
        return ("bad_json",) + empty + ("{}",)
    if not isinstance(doc, dict):
        return ("not_object",) + empty + ("{}",)
    fields = tuple(None if doc.get(k) is None else compact(doc[k]) for k in SCALAR_KEYS)
    symptoms = doc.get("symptoms")
    sym = compact({_utf8_safe(k): compact(v) for k, v in symptoms.items()}) if isinstance(symptoms, dict) else None
    return ("ok",) + fields + (sym,)


def note_body_text(body):
    """(status, text) of a note file's body: the ``text`` key of one JSON object."""
    if body is None:
        return ("bad_json", None)
    if body.startswith("\ufeff"):
        body = body[1:]
    ok, doc = _load(body)
    if not ok:
        return ("bad_json", None)
    if not isinstance(doc, dict):
        return ("not_object", None)
    if "text" not in doc:
        return ("ok", "")
    value = doc["text"]
    if value is None:
        return ("null_text", None)
    if not isinstance(value, str):
        return ("text_not_string", None)
    return ("ok", _utf8_safe(value))


@F.pandas_udf(RESPONSE_STRUCT)
def parse_response(responses: pd.Series) -> pd.DataFrame:
    rows = [parse_response_text(None if pd.isna(r) else r) for r in responses]
    return pd.DataFrame(rows, columns=[f.name for f in RESPONSE_STRUCT.fields])


@F.pandas_udf(BODY_STRUCT)
def parse_note_body(bodies: pd.Series) -> pd.DataFrame:
    rows = [note_body_text(None if pd.isna(b) else b) for b in bodies]
    return pd.DataFrame(rows, columns=["status", "text"])


# Ship this module's worker functions by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
