"""Comparisons over time and between versions: model answers, patients' risk, and segmentation runs."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinseg.operators.extraction import answer_values
from clinseg.session import cut_lineage, new_work_dir
from clinseg.sources.sinks import write_table

#: Differences below this are rounding.
_NOTHING = 1e-9


def model_version_comparison(parsed: DataFrame) -> DataFrame:
    """How often two model versions give the same answer for the same record, field by field.

    ``parsed`` are parsed responses.  A version's answer for a record is its latest usable one.  ``records`` have answers by both
    versions; ``same``, ``different``, ``only_a``, ``only_b`` and ``neither`` add up to them.  Symptoms are the same if the sets of their
    names are.
    """
    usable = answer_values(parsed.filter("status = 'ok' and model_version is not null"))
    order = F.struct("requested_at", "response_id")
    answers = usable.groupBy("health_data_id", "model_version").agg(F.max_by("answers", order).alias("answers"))
    a = answers.select("health_data_id", F.col("model_version").alias("version_a"), F.col("answers").alias("a"))
    b = answers.select("health_data_id", F.col("model_version").alias("version_b"), F.col("answers").alias("b"))
    pairs = a.join(b, "health_data_id").filter("version_a < version_b").select("version_a", "version_b", F.inline(F.arrays_zip(
        F.col("a.field").alias("field"), F.col("a.value").alias("a"), F.col("b.value").alias("b"))))
    has_a, has_b = F.col("a").isNotNull(), F.col("b").isNotNull()
    return pairs.groupBy("version_a", "version_b", "field").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("a") == F.col("b")).alias("same"),
        F.count_if(F.col("a") != F.col("b")).alias("different"),
        F.count_if(has_a & ~has_b).alias("only_a"),
        F.count_if(~has_a & has_b).alias("only_b"),
        F.count_if(~has_a & ~has_b).alias("neither"),
    )


def patient_risk_trend(risks: DataFrame) -> DataFrame:
    """The risk of each customer on the first and the last date, and its slope by year, for customers with two dates or more.

    ``risks`` has ``customer_id, collection_date, risk_score`` for each record.  A customer's risk on a date is the mean of that day's
    records.  The least-squares line gives each date the same weight.
    """
    days = risks.filter("risk_score is not null and collection_date is not null").groupBy("customer_id", "collection_date").agg(F.avg("risk_score").alias("risk"))
    slope = 365 * F.regr_slope("risk", F.unix_date("collection_date"))
    return days.groupBy("customer_id").agg(
        F.count("*").alias("dates"), F.min("collection_date").alias("first_date"), F.max("collection_date").alias("last_date"),
        F.min_by("risk", "collection_date").alias("first_risk"), F.max_by("risk", "collection_date").alias("last_risk"),
        F.when(F.abs(slope) < _NOTHING, 0.0).otherwise(slope).alias("slope_per_year"),
    ).filter("dates > 1")


def segment_inertia(assignments: DataFrame, runs: DataFrame, vectors: DataFrame, columns) -> DataFrame:
    """The sum of squared distances to their mean of the records in each segment of each run, all on the same ``vectors``.

    ``vectors`` has ``scope, medical_department, health_data_id`` and the numbers in ``columns``.  The last label that a run gave a record
    in a scope counts.  Sums of squares are merged as moments around the mean, so that none loses digits.
    """
    known = assignments.join(F.broadcast(runs.select("run_id").distinct()), "run_id", "left_semi")
    labels = known.groupBy("run_id", "scope", "health_data_id").agg(F.max_by("cluster", "assignment_id").alias("cluster"))
    squares = F.count("*") * reduce(add, (F.var_pop(c) for c in columns))
    sums = labels.join(vectors, ["scope", "health_data_id"]).groupBy("run_id", "scope", "medical_department", "cluster").agg(
        F.count("*").alias("n"), squares.alias("inertia"))
    return sums.join(F.broadcast(runs), "run_id").select(
        "run_id", "started_at", "seed", "model_version", "scope", "medical_department", "cluster", "n",
        F.when(F.col("inertia") < _NOTHING, 0.0).otherwise(F.col("inertia")).alias("inertia"))


def segment_new_records(assignments: DataFrame, runs: DataFrame, vectors: DataFrame, columns) -> DataFrame:
    """Each run's unlabelled records in the segment whose mean is nearest, with the distance to it.

    ``vectors`` has ``health_data_id`` and the numbers in ``columns``.  Only labels over all records count, and of a record's labels in a run the
    last.  The driver gets the ids of the runs; their few means join by a written table, whose size Spark knows.
    """
    spark, vectors = vectors.sparkSession, cut_lineage(vectors.select("health_data_id", *columns))
    known = assignments.filter("scope = 'overall'").join(F.broadcast(runs.select("run_id").distinct()), "run_id", "left_semi")
    labels = cut_lineage(known.groupBy("run_id", "health_data_id").agg(F.max_by("cluster", "assignment_id").alias("cluster")))
    means = labels.join(vectors, "health_data_id").groupBy("run_id", "cluster").agg(F.array(*(F.avg(c) for c in columns)).alias("mean"))
    segments = write_table(means.groupBy("run_id").agg(F.collect_list(F.struct("cluster", "mean")).alias("segments")), new_work_dir(spark, "segment_means"))
    run_ids = F.array(*(F.lit(x.run_id) for x in segments.select("run_id").collect())).cast("array<string>")
    labelled = labels.groupBy("health_data_id").agg(F.collect_set("run_id").alias("labelled"))
    others = F.array_except(run_ids, F.coalesce("labelled", F.array().cast("array<string>")))
    vector = F.array(*columns)

    def distance(segment):
        squares = F.zip_with(vector, segment.mean, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))

    # rounded first, so that ties don't hang on the order in which means were summed
    nearest = F.array_min(F.transform("segments", lambda x: F.struct(F.round(distance(x), 9).alias("rounded"), x.cluster.alias("cluster"), distance(x).alias("distance"))))
    return (
        vectors.join(labelled, "health_data_id", "left").select("health_data_id", *columns, F.explode(others).alias("run_id"))
        .join(segments, "run_id").select("run_id", "health_data_id", nearest.alias("nearest"))
        .select("run_id", "health_data_id", "nearest.cluster", "nearest.distance")
    )


def symptom_pairs(features: DataFrame, risks: DataFrame) -> DataFrame:
    """Symptoms that occur in the same record: in how many, how much more often than by chance, and the mean risk there.

    ``risks`` has ``health_data_id, risk_score`` for every record that counts.  Records with the same symptoms are added up before pairs are
    made.  A record's set is no longer than the list of symptom names in use, so it gives no more pairs than the result may have.
    """
    given = features.filter("feature_type = 'symptom' and feature_name is not null")
    sets = given.groupBy("health_data_id").agg(F.array_sort(F.collect_set("feature_name")).alias("symptoms"))
    counted = cut_lineage(sets.join(risks, "health_data_id").groupBy("symptoms").agg(F.count("*").alias("n"), F.sum("risk_score").alias("risk"), F.count("risk_score").alias("risks")))
    total = counted.agg(F.sum("n")).first()[0]
    single = counted.select(F.explode("symptoms").alias("symptom"), "n").groupBy("symptom").agg(F.sum("n").alias("n"))
    single = write_table(single, new_work_dir(features.sparkSession, "symptom_counts"))
    first = counted.select("*", F.posexplode("symptoms").alias("place", "symptom_a"))
    pairs = first.select("symptom_a", F.explode(F.slice("symptoms", F.col("place") + 2, F.size("symptoms"))).alias("symptom_b"), "n", "risk", "risks")
    sums = pairs.groupBy("symptom_a", "symptom_b").agg(F.sum("n").alias("records"), F.try_divide(F.sum("risk"), F.sum("risks")).alias("avg_risk"))
    count = lambda side: single.select(F.col("symptom").alias(f"symptom_{side}"), F.col("n").alias(f"n_{side}"))
    lift = F.col("records") * F.lit(total).cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))
    return sums.join(count("a"), "symptom_a").join(count("b"), "symptom_b").select("symptom_a", "symptom_b", "records", lift.alias("lift"), "avg_risk")


def extraction_accuracy(parsed: DataFrame, reviewed: DataFrame) -> DataFrame:
    """How often answers agree with what clinicians found in the same notes, field by field.

    ``parsed`` are parsed responses whose ``health_data_id`` is that of ``reviewed``, one for each note; ``reviewed`` has the fields by
    name and ``symptoms`` as an array.  ``expected`` values were found by the reviewers and ``answered`` ones by the model, ``correct`` by both.
    Each symptom counts as a value.  Case and outer spaces don't matter.
    """
    fields = ("age", "gender", "height", "weight", "primary_diagnosis", "medical_department")
    plain = lambda value: F.nullif(F.lower(F.trim(value)), F.lit(""))
    said = lambda value: F.coalesce(F.filter(F.array(plain(value)), lambda x: x.isNotNull()), F.array().cast("array<string>"))
    names = F.coalesce(F.array_distinct(F.transform("symptoms", lambda x: F.replace(plain(x), F.lit(" "), F.lit("_")))), F.array().cast("array<string>"))
    truth = [F.struct(F.lit(x).alias("field"), said(F.col(x)).alias("expected")) for x in fields] + [F.struct(F.lit("symptoms").alias("field"), names.alias("expected"))]
    symptoms = F.coalesce(F.from_json("a.value", "array<string>"), F.array().cast("array<string>"))
    found = answer_values(parsed.filter("status = 'ok'")).select("health_data_id", F.explode("answers").alias("a")).select(
        "health_data_id", "a.field", F.when(F.col("a.field") == "symptoms", symptoms).otherwise(said(F.col("a.value"))).alias("answered"))
    both = reviewed.select("health_data_id", F.inline(F.array(*truth))).join(found, ["health_data_id", "field"], "left")
    sums = both.groupBy("field").agg(
        F.count("*").alias("notes"), F.sum(F.size("expected")).alias("expected"), F.sum(F.coalesce(F.size("answered"), F.lit(0))).alias("answered"),
        F.sum(F.coalesce(F.size(F.array_intersect("expected", "answered")), F.lit(0))).alias("correct"))
    return sums.select("*", F.try_divide("correct", "answered").alias("precision"), F.try_divide("correct", "expected").alias("recall"))
