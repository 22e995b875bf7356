"""Report tables over labelled records: the data behind each segment chart.

Inputs are the *labelled sets*: cleaned matrix rows whose catalog record is
marked CLUSTERED, with the label read from ``data_quality_score`` (see
:func:`labelled_set`, :func:`department_labelled_set`).  Every report is a
``groupBy`` with partial aggregation; gap filling uses ``pivot`` over a fixed
value list (clusters 0..3) and ``unpivot`` back to long rows, or a grid exploded
from a small collected label set - never a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinseg.functions.columns import round_half_even
from clinseg.session import cut_lineage

CLUSTERS = (0, 1, 2, 3)


def _labels(records: DataFrame) -> DataFrame:
    return records.filter(
        (F.col("annotation_status") == "CLUSTERED") & F.col("data_quality_score").isNotNull()
    ).select("health_data_id", F.col("data_quality_score").cast("int").alias("cluster"))


def labelled_set(clean: DataFrame, records: DataFrame) -> DataFrame:
    """Cleaned matrix rows with the segment label stored in the catalog."""
    return clean.join(_labels(records), "health_data_id", "inner")


def department_labelled_set(dept_matrix: DataFrame, eligible: DataFrame, records: DataFrame) -> DataFrame:
    """Department matrix rows of eligible departments, with age and risk, and their stored label."""
    rows = dept_matrix.filter(F.col("age").isNotNull() & F.col("risk_score").isNotNull()).join(
        eligible.select("medical_department"), "medical_department", "left_semi")
    return rows.join(_labels(records), "health_data_id", "inner").withColumnRenamed(
        "medical_department", "department")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _long_from_pivot(wide: DataFrame, keys: list, values: list, var: str, val: str) -> DataFrame:
    cols = [F.col(_quote(str(v))) for v in values]
    if not cols:
        return wide.select(*keys, F.lit(None).cast("string").alias(var), F.lit(None).alias(val)).limit(0)
    return wide.unpivot(keys, cols, var, val)


def cluster_sizes(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).orderBy("cluster")


def age_risk_points(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("cluster", "age", "risk_score").agg(F.count(F.lit(1)).alias("n"))


def histogram(labelled: DataFrame, value: str, bins: int = 20, by=("cluster",)) -> DataFrame:
    """``bins`` equal bins over each group's own min..max; the last bin is closed.

    Equal bounds are widened by 0.5 each way.  Every bin appears, empty or not.
    Equal values are counted first, so that no group's rows meet in one task.
    """
    by = list(by)
    values = labelled.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    bounds = (
        values.groupBy(*by)
        .agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
        .select(*by,
                F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    )
    binned = values.join(bounds, by, "inner").withColumn(
        "bin", F.least(F.floor((F.col(value) - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins)))
    counts = binned.groupBy(*by, "bin").agg(F.sum("n").alias("n"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, by + ["bin"], "left").select(
        *by, F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def risk_histogram(labelled: DataFrame) -> DataFrame:
    return histogram(labelled, "risk_score")


def age_histogram(labelled: DataFrame) -> DataFrame:
    return histogram(labelled, "age")


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """Mean and sample deviation of age and risk, and mean gender code, to 2 decimals."""
    return labelled.groupBy("cluster").agg(
        round_half_even(F.avg("age"), 2).alias("avg_age"),
        round_half_even(F.stddev_samp("age"), 2).alias("std_age"),
        round_half_even(F.avg("risk_score"), 2).alias("avg_risk"),
        round_half_even(F.stddev_samp("risk_score"), 2).alias("std_risk"),
        round_half_even(F.avg("gender_encoded"), 2).alias("avg_gender"),
    )


def cluster_disease_crosstab(labelled: DataFrame) -> DataFrame:
    """Counts by cluster and disease category for every pair of present values, 0 when none.

    The grid is the distinct categories (distributed) with the few cluster
    labels exploded onto them, left-joined to the counts: no pivot columns and
    no cross join, however many categories there are.
    """
    counts = labelled.groupBy("cluster", "disease_category").agg(F.count(F.lit(1)).alias("n"))
    clusters = [r[0] for r in labelled.select("cluster").distinct().collect()]
    grid = labelled.select("disease_category").distinct().withColumn(
        "cluster", F.explode(F.array(*[F.lit(c).cast("int") for c in sorted(clusters)])
                             if clusters else F.array().cast("array<int>")))
    return grid.join(counts, ["cluster", "disease_category"], "left").select(
        "cluster", "disease_category", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def department_cluster_stats(dept_labelled: DataFrame) -> DataFrame:
    return dept_labelled.groupBy("department", "cluster").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("age").alias("avg_age"),
        F.avg("risk_score").alias("avg_risk"),
        F.stddev_samp("age").alias("std_age"),
        F.stddev_samp("risk_score").alias("std_risk"),
    )


def _department_pivot(dept_labelled: DataFrame, agg, name: str) -> DataFrame:
    wide = dept_labelled.groupBy("department").pivot("cluster", list(CLUSTERS)).agg(agg)
    long = _long_from_pivot(wide, ["department"], list(CLUSTERS), "cluster", name)
    return long.select("department", F.col("cluster").cast("int").alias("cluster"), name)


def department_cluster_counts(dept_labelled: DataFrame) -> DataFrame:
    """Department x cluster 0..3 counts; an empty cell stays null."""
    out = _department_pivot(dept_labelled, F.count(F.lit(1)), "n")
    return out.withColumn("n", F.when(F.col("n") > 0, F.col("n")).cast("bigint"))


def department_risk_pivot(dept_labelled: DataFrame) -> DataFrame:
    return _department_pivot(dept_labelled, round_half_even(F.avg("risk_score"), 3), "avg_risk")


def department_age_pivot(dept_labelled: DataFrame) -> DataFrame:
    return _department_pivot(dept_labelled, round_half_even(F.avg("age"), 1), "avg_age")


def group_quantiles(values: DataFrame, keys: list, value: str, shares: list) -> DataFrame:
    """Interpolated quantiles ``q0``, ``q1`` ... of ``value`` for each group of ``keys``, given each distinct value with its count ``n``.

    The values are sorted over all tasks.  Each stretch of a group that lies in one task gets the number of rows before it, so
    that every value knows its places among the group's sorted rows.  The values at the places around each quantile are then
    picked by plain aggregation; no task holds a whole group, however many distinct values it has.
    """
    sorted_values = cut_lineage(values.select(*keys, value, "n").repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy(*keys).orderBy("part")
    stretches = sorted_values.groupBy(*keys, "part").agg(F.sum("n").alias("rows")).select(
        *keys, "part", (F.sum("rows").over(before) - F.col("rows")).alias("before"), F.sum("rows").over(Window.partitionBy(*keys)).alias("total"))
    within = Window.partitionBy(*keys, "part").orderBy(value)
    placed = sorted_values.join(stretches, [*keys, "part"]).withColumn("end", F.col("before") + F.sum("n").over(within)).withColumn("start", F.col("end") - F.col("n"))

    def at(place):
        return F.max(F.when((F.col("start") <= place) & (place < F.col("end")), F.col(value)))

    place = [share * (F.col("total") - 1) for share in shares]
    picked = placed.groupBy(*keys, "total").agg(*(at(f(p)).alias(f"{name}{i}") for i, p in enumerate(place) for name, f in (("low", F.floor), ("high", F.ceil))))
    part = lambda p: p - F.floor(p)
    return picked.select(*keys, *(
        F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.col(f"low{i}")).otherwise((1 - part(p)) * F.col(f"low{i}") + part(p) * F.col(f"high{i}")).alias(f"q{i}")
        for i, p in enumerate(place)))


def department_risk_boxplot(dept_labelled: DataFrame) -> DataFrame:
    """Interpolated quartiles of risk, whiskers within 1.5 IQR and outlier counts per department and cluster.

    Equal risks are counted first.  Neither a group's rows nor its distinct risks meet in one task.
    """
    keys = ["department", "cluster"]
    values = cut_lineage(dept_labelled.groupBy(*keys, "risk_score").agg(F.count(F.lit(1)).alias("n")))
    q = group_quantiles(values, keys, "risk_score", [0.25, 0.5, 0.75]).toDF(*keys, "q1", "median", "q3")
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    x = F.col("risk_score")
    inside = (x >= F.col("_lo")) & (x <= F.col("_hi"))
    agg = values.join(q, keys, "inner").groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(inside, x)).alias("whisker_lo"),
        F.max(F.when(inside, x)).alias("whisker_hi"),
        F.sum(F.when(inside, 0).otherwise(F.col("n"))).alias("n_outliers"),
        F.sum("n").alias("n"),
    )
    return agg.select(*keys, "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers", "n")


def department_summary(stats: DataFrame) -> DataFrame:
    """Per department: total count and the unweighted mean of the cluster means."""
    return stats.groupBy("department").agg(
        F.sum("count").cast("bigint").alias("n"),
        round_half_even(F.avg("avg_risk"), 2).alias("avg_risk"),
        round_half_even(F.avg("avg_age"), 2).alias("avg_age"),
    )


def cluster_balance(sizes: DataFrame, dept_stats: DataFrame) -> DataFrame:
    """Share of each cluster and largest / smallest size, overall and per department."""
    overall = sizes.select(F.lit("overall").alias("scope"), "cluster", "n")
    per_dept = dept_stats.select(F.col("department").alias("scope"), "cluster", F.col("count").alias("n"))
    both = overall.unionByName(per_dept)
    w = Window.partitionBy("scope")
    return both.select(
        "scope", "cluster", F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.sum("n").over(w)).alias("share"),
        (F.max("n").over(w) / F.min("n").over(w)).alias("ratio"),
    )


def cluster_distribution_shape(labelled: DataFrame) -> DataFrame:
    """Range, population skewness and excess kurtosis of risk, and range of age, per cluster."""
    risk, age = F.col("risk_score"), F.col("age")
    flat = F.var_pop(risk) == 0
    return labelled.groupBy("cluster").agg(
        F.min(risk).alias("risk_min"),
        F.max(risk).alias("risk_max"),
        (F.max(risk) - F.min(risk)).alias("risk_range"),
        F.when(~flat, F.skewness(risk)).alias("risk_skewness"),
        F.when(~flat, F.kurtosis(risk)).alias("risk_kurtosis"),
        (F.max(age) - F.min(age)).alias("age_range"),
    )


def age_risk_segments(labelled: DataFrame) -> DataFrame:
    """Correlation of age and risk, counts per quadrant around the means, and counts per age band."""
    age, risk = F.col("age"), F.col("risk_score")
    means = labelled.agg(F.avg(age).alias("a"), F.avg(risk).alias("r")).first()
    mean_age = means["a"] if means["a"] is not None else 0.0
    mean_risk = means["r"] if means["r"] is not None else 0.0
    hi_age, hi_risk = age >= F.lit(mean_age), risk >= F.lit(mean_risk)
    segments = [
        ("quadrant", "high_age_high_risk", hi_age & hi_risk),
        ("quadrant", "high_age_low_risk", hi_age & ~hi_risk),
        ("quadrant", "low_age_high_risk", ~hi_age & hi_risk),
        ("quadrant", "low_age_low_risk", ~hi_age & ~hi_risk),
        ("age_band", "under_20", age < 20),
        ("age_band", "20_40", (age >= 20) & (age < 40)),
        ("age_band", "40_60", (age >= 40) & (age < 60)),
        ("age_band", "60_plus", age >= 60),
    ]
    constant = (F.var_pop(age) == 0) | (F.var_pop(risk) == 0)
    one = labelled.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.when(~constant, F.corr(age, risk)).alias("_corr"),
        *[F.count_if(cond).alias(f"{kind}|{name}") for kind, name, cond in segments],
    )
    counts = one.unpivot(["_rows", "_corr"], [F.col(_quote(f"{k}|{n}")) for k, n, _ in segments], "_seg", "n")
    counts = counts.select(
        F.split(F.col("_seg"), r"\|")[0].alias("kind"), F.split(F.col("_seg"), r"\|")[1].alias("segment"),
        F.col("n").cast("bigint").alias("n"), F.lit(None).cast("double").alias("value"))
    corr = one.select(F.lit("correlation").alias("kind"), F.lit("age_risk").alias("segment"),
                      F.col("_rows").cast("bigint").alias("n"), F.col("_corr").alias("value"))
    return corr.unionByName(counts)


def cluster_highlights(crosstab: DataFrame, dept_stats: DataFrame) -> DataFrame:
    """Dominant category and category count per cluster; highest- and lowest-risk department pairs."""
    per_cluster = crosstab.groupBy("cluster").agg(
        F.min_by(F.struct(F.col("disease_category"), F.col("n")),
                 F.struct((-F.col("n")).alias("neg_n"), F.col("disease_category"))).alias("top"),
        F.count_if(F.col("n") > 0).alias("categories"),
    )
    dominant = per_cluster.select(F.lit("dominant_category").alias("kind"), F.col("cluster").cast("string").alias("grp"),
                                  F.col("top.disease_category").alias("value"), F.col("top.n").cast("bigint").alias("n"))
    count = per_cluster.select(F.lit("category_count").alias("kind"), F.col("cluster").cast("string").alias("grp"),
                               F.lit(None).cast("string").alias("value"), F.col("categories").cast("bigint").alias("n"))
    pair = F.struct(F.col("department"), F.col("cluster"), F.col("count"))
    extremes = dept_stats.agg(
        F.min_by(pair, F.struct((-F.col("avg_risk")).alias("r"), "department", "cluster")).alias("hi"),
        F.min_by(pair, F.struct(F.col("avg_risk").alias("r"), "department", "cluster")).alias("lo"),
    ).filter(F.col("hi").isNotNull())
    hi = extremes.select(F.lit("highest_risk_pair").alias("kind"), F.col("hi.department").alias("grp"),
                         F.col("hi.cluster").cast("string").alias("value"), F.col("hi.count").cast("bigint").alias("n"))
    lo = extremes.select(F.lit("lowest_risk_pair").alias("kind"), F.col("lo.department").alias("grp"),
                         F.col("lo.cluster").cast("string").alias("value"), F.col("lo.count").cast("bigint").alias("n"))
    return dominant.unionByName(count).unionByName(hi).unionByName(lo)
