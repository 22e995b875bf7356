"""From raw model responses to long feature rows.

parse -> scalar and symptom rows -> content-hashed ids.  Only the JSON parse is
Python (see :mod:`clinseg.functions.pyjson`); formatting, exploding, hashing and
the id anti-joins are built-in expressions.  Responses are deduplicated on
``response_id`` (repeated log rows are identical copies) and a record's chosen
response is picked with ``max_by`` under partial aggregation, so a record that
retried thousands of times costs one row per map task, not one hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinseg.functions.columns import hashed_id, json_scalar_text, json_truthy
from clinseg.functions.pyjson import SCALAR_COLUMNS, parse_response

DEPARTMENTS = (
    # The 12 medical departments the extraction instructions allow, in their listed order.
    "Cardiology", "Neurology", "Orthopedics / Musculoskeletal", "Pulmonology", "Gastroenterology",
    "Endocrinology", "Oncology", "Dermatology", "Infectious Diseases", "Psychiatry / Behavioral",
    "Obstetrics / Gynecology", "Radiology",
)

# (JSON key column, feature_type, feature_name, unit); risk uses a configurable type.
SCALAR_VOCABULARY = (
    ("age", "demographic", "age", "years"),
    ("gender", "demographic", "gender", None),
    ("height", "demographic", "height", None),
    ("weight", "demographic", "weight", None),
    ("diagnosis", "diagnosis", "primary_diagnosis", None),
    ("risk_score", None, "risk_score", "probability"),
    ("medical_department", "category", "medical_department", None),
)

JSON_NUMBER = r"^(-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"

FEATURE_COLUMNS = ("feature_id", "health_data_id", "feature_type", "feature_name", "feature_value", "unit",
                   "extraction_method", "embedding_vector", "model_version", "created_timestamp")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``: rows logged twice are identical copies, and whole rows are compared by hash."""
    return responses.distinct()


def parse_extraction(responses: DataFrame, keep=("model_version", "requested_at")) -> DataFrame:
    """One row per response: status and the seven fields and symptoms as compact JSON text.

    status is call_failed (null response), bad_json (not one JSON document),
    not_object (valid JSON, not an object) or ok.  ``symptoms`` is null for an ok
    response whose symptoms are not an object, and empty for non-ok responses.
    """
    base = distinct_responses(responses)
    extra = [c for c in keep if c in base.columns]
    parsed = base.select("response_id", "health_data_id", *extra, parse_response(F.col("response")).alias("p"))
    return parsed.select(
        "response_id", "health_data_id", F.col("p.status").alias("status"),
        *[F.col(f"p.{c}").alias(c) for c in SCALAR_COLUMNS],
        F.when(F.col("p.status") != "ok", F.create_map().cast("map<string,string>"))
        .otherwise(F.from_json(F.col("p.symptoms_json"), "map<string,string>")).alias("symptoms"),
        *extra,
    )


def scalar_features(parsed: DataFrame, risk_type: str = "risk") -> DataFrame:
    """Long rows for the seven scalar fields of ok responses.

    Every field but risk is emitted when truthy (not null, "", numeric 0, false,
    [] or {}); risk is emitted whenever it is not null, so 0 is kept.
    """
    return parsed.filter(F.col("status") == "ok").select("*", F.inline(_scalar_entries(risk_type)))


def symptom_features(parsed: DataFrame) -> DataFrame:
    """One row per symptom of ok responses whose symptoms are an object.

    The name is lower-cased with spaces as underscores; a null severity is 'None'.
    """
    rows = parsed.filter((F.col("status") == "ok") & F.col("symptoms").isNotNull()).select(
        "*", F.explode("symptoms").alias("symptom_key", "_js"))
    js = F.col("_js")
    return rows.select(
        "*",
        F.lit("symptom").alias("feature_type"),
        F.replace(F.lower(F.col("symptom_key")), F.lit(" "), F.lit("_")).alias("feature_name"),
        F.when(js == "null", F.lit("None")).otherwise(json_scalar_text(js)).alias("feature_value"),
        F.lit("severity_score").alias("unit"),
    ).drop("_js")


def chosen_responses(responses: DataFrame) -> DataFrame:
    """Per record, the latest non-null response (ties to the highest response id)."""
    order = F.struct(F.col("requested_at"), F.col("response_id"))
    picked = (
        responses.filter(F.col("response").isNotNull())
        .groupBy("health_data_id")
        .agg(F.max_by(F.col("response_id"), order).alias("response_id"))
    )
    return distinct_responses(responses).join(picked, ["health_data_id", "response_id"], "inner")


def _scalar_entries(risk_type: str):
    entries = []
    for col, ftype, fname, unit in SCALAR_VOCABULARY:
        js = F.col(col)
        emit = js.isNotNull() if col == "risk_score" else json_truthy(js)
        entries.append(F.struct(
            F.lit(ftype or risk_type).alias("feature_type"), F.lit(fname).alias("feature_name"),
            json_scalar_text(js).alias("feature_value"), F.lit(unit).cast("string").alias("unit"),
            emit.alias("_emit")))
    return F.transform(F.filter(F.array(*entries), lambda e: e["_emit"]), lambda e: F.struct(
        e["feature_type"].alias("feature_type"), e["feature_name"].alias("feature_name"),
        e["feature_value"].alias("feature_value"), e["unit"].alias("unit")))


def _symptom_entries():
    entries = F.coalesce(F.map_entries("symptoms"),
                         F.array().cast("array<struct<key:string,value:string>>"))
    return F.transform(entries, lambda e: F.struct(
        F.lit("symptom").alias("feature_type"),
        F.replace(F.lower(e["key"]), F.lit(" "), F.lit("_")).alias("feature_name"),
        F.when(e["value"] == "null", F.lit("None")).otherwise(json_scalar_text(e["value"])).alias("feature_value"),
        F.lit("severity_score").alias("unit")))


def answer_values(parsed: DataFrame) -> DataFrame:
    """``parsed`` ok responses with ``answers``: ``field, value`` for each scalar field and for symptoms.

    A value is what the feature row would hold, and null if there would be none.  That of symptoms is the sorted set of
    their names as text.
    """
    rows = _scalar_entries("risk")
    value = lambda name: F.get(F.filter(rows, lambda e: e["feature_name"] == name), F.lit(0))["feature_value"]
    names = F.array_sort(F.array_distinct(F.transform(_symptom_entries(), lambda e: e["feature_name"])))
    fields = [(name, value(name)) for _, _, name, _ in SCALAR_VOCABULARY] + [("symptoms", F.when(F.size(names) > 0, F.to_json(names)))]
    return parsed.withColumn("answers", F.array(*(F.struct(F.lit(name).alias("field"), found.alias("value")) for name, found in fields)))


def feature_entries(risk_type: str = "risk") -> Column:
    """The distinct features of a parsed response as an array of type, name, value and unit."""
    return F.array_distinct(F.concat(_scalar_entries(risk_type), _symptom_entries()))


def _ids(entries: Column) -> Column:
    return F.transform(entries, lambda e: hashed_id(F.col("health_data_id"), e["feature_type"], e["feature_name"], e["feature_value"]))


def feature_ids() -> Column:
    """The distinct ids of a parsed response's features."""
    return F.array_distinct(_ids(feature_entries()))


def feature_rows_from_parsed(parsed: DataFrame, run_ts, extraction_method: str = "llm",
                             risk_type: str = "risk") -> DataFrame:
    """Scalar and symptom rows of parsed ok responses, with content-hashed ids.

    ``parsed`` holds one response per record (its chosen one), so rows with
    equal ids can only come from the same response: of its entries with equal
    ids the first is kept before a single explode, with no shuffle and one
    evaluation of the parse.
    """
    ok = parsed.filter(F.col("status") == "ok")
    named = ok.select("health_data_id", "model_version", feature_entries(risk_type).alias("entries")).withColumn("ids", _ids(F.col("entries")))
    first = F.filter(F.arrays_zip(F.col("ids").alias("feature_id"), F.col("entries").alias("entry")),
                     lambda e, i: F.array_position("ids", e["feature_id"]) == i + 1)
    rows = named.select("health_data_id", "model_version", F.inline(first)).select(
        "health_data_id", "model_version", "feature_id", "entry.*")
    return rows.select(
        "feature_id", "health_data_id", "feature_type", "feature_name", "feature_value", "unit",
        F.lit(extraction_method).alias("extraction_method"),
        F.lit(None).cast("array<float>").alias("embedding_vector"),
        "model_version",
        F.lit(run_ts).cast("timestamp_ntz").alias("created_timestamp"),
    )


def feature_rows(responses: DataFrame, run_ts, extraction_method: str = "llm", risk_type: str = "risk") -> DataFrame:
    """Feature rows of each record's chosen response (only when it parses to an object)."""
    parsed = parse_extraction(chosen_responses(responses))
    return feature_rows_from_parsed(parsed, run_ts, extraction_method, risk_type)


def extraction_contract_check(parsed: DataFrame) -> DataFrame:
    """Violations of the extraction rules among ok responses; nothing is dropped.

    risk_range / risk_type: risk outside [0, 1], or not a number.
    severity_range / severity_type: a symptom severity outside [0, 1], or not a number.
    department: a department that is not exactly one of the 12.
    All checks of a response are built as one array and exploded once.
    """
    def check(rule, field, value):
        return F.struct(rule.alias("rule"), field.alias("field"), value.alias("value"))

    risk = F.col("risk_score")
    risk_num = risk.rlike(JSON_NUMBER)
    risk_rule = F.when(risk.isNull(), F.lit(None)).when(
        risk_num & ~risk.try_cast("double").between(0.0, 1.0), F.lit("risk_range")).when(
        ~risk_num, F.lit("risk_type"))
    dept = F.col("medical_department")
    dept_text = F.when(dept.startswith('"'), json_scalar_text(dept))
    dept_rule = F.when(dept.isNotNull() & (dept_text.isNull() | ~dept_text.isin(*DEPARTMENTS)), F.lit("department"))
    symptoms = F.coalesce(F.map_entries("symptoms"), F.array().cast("array<struct<key:string,value:string>>"))

    def severity(e):
        v = e["value"]
        num = v.rlike(JSON_NUMBER)
        rule = F.when(v == "null", F.lit(None)).when(
            num & ~v.try_cast("double").between(0.0, 1.0), F.lit("severity_range")).when(~num, F.lit("severity_type"))
        return check(rule, e["key"], v)

    checks = F.concat(F.array(check(risk_rule, F.lit("risk_score"), risk)), F.transform(symptoms, severity),
                      F.array(check(dept_rule, F.lit("medical_department"), dept)))
    found = F.filter(checks, lambda c: c["rule"].isNotNull())
    return parsed.filter(F.col("status") == "ok").select("response_id", "health_data_id", F.inline(found))


def extraction_status_counts(parsed: DataFrame) -> DataFrame:
    """Responses and distinct records per model version and parse status."""
    return parsed.groupBy("model_version", "status").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("health_data_id").alias("records"))


def stuck_notes(pending: DataFrame, responses: DataFrame, min_attempts: int = 1) -> DataFrame:
    """Pending records with their extraction attempts: count, failures, last status and time."""
    rel = responses.join(pending.select("health_data_id"), "health_data_id", "left_semi")
    parsed = parse_extraction(rel)
    order = F.struct(F.col("requested_at"), F.col("response_id"))
    out = parsed.groupBy("health_data_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") != "ok").alias("failed"),
        F.max_by(F.col("status"), order).alias("last_status"),
        F.max("requested_at").alias("last_at"),
    )
    return out.filter(F.col("attempts") >= min_attempts)


def failed_notes(pending: DataFrame, records: DataFrame, responses: DataFrame) -> DataFrame:
    """Pending notes of which no attempt gave a usable answer: their attempts, the times, and the last status and error."""
    attempts = parse_extraction(responses.join(pending.select("health_data_id"), "health_data_id", "left_semi"), keep=("requested_at", "error"))
    last = F.max_by(F.struct("status", "error"), F.struct("requested_at", "response_id"))
    notes = attempts.groupBy("health_data_id").agg(
        F.count_distinct("response_id").alias("attempts"), F.count_if(F.col("status") == "ok").alias("usable"),
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"), last.alias("last"))
    return notes.filter("usable = 0").join(records.select("health_data_id", "customer_id", "file_path"), "health_data_id").select(
        "health_data_id", "customer_id", "file_path", "attempts", "first_at", "last_at", F.col("last.status").alias("last_status"),
        F.coalesce("last.error", "last.status").alias("last_error"))
