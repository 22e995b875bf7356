"""Properties over the real tables: partitioning does not change results; z-scores and histograms
keep their laws."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from clinseg.plans import catalog, extraction, segments

RUN_TS = dt.datetime(2025, 1, 1)

JOBS = {
    "feature_matrix": segments.feature_matrix,
    "cluster_profile": segments.cluster_profile,
    "department_risk_boxplot": segments.department_risk_boxplot,
    "cluster_disease_crosstab": segments.cluster_disease_crosstab,
    "assign_customer_ids": catalog.assign_customer_ids,
    "dedup_keep_first": catalog.dedup_keep_first,
    "feature_rows": lambda spark, d: extraction.feature_rows(spark, d, RUN_TS),
}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_results_do_not_depend_on_partitioning(spark, sf, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(JOBS[name](spark, sf))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(JOBS[name](spark, sf))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(few) == len(many)
    for a, b in zip(few, many):
        assert all(x == y or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12))
                   for x, y in zip(a, b)), (a, b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_z_scores_are_standard(spark, data_dir, scale):
    z = segments.standardize(spark, os.path.join(data_dir, scale))
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in ("z_age", "z_risk", "z_gender", "z_department")],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in ("z_age", "z_risk", "z_gender", "z_department")]).first()
    for c in ("z_age", "z_risk", "z_gender", "z_department"):
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1.0) < 1e-9 or stats[f"s_{c}"] == 0.0


def test_z_scores_are_standard_inside_each_department(spark, sf):
    z = segments.standardize_by_department(spark, sf)
    per = z.groupBy("medical_department").agg(F.avg("z_age").alias("m"), F.stddev_pop("z_age").alias("s")).collect()
    assert per
    for r in per:
        assert abs(r.m) < 1e-9 and (abs(r.s - 1.0) < 1e-9 or r.s == 0.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_histogram_bins_sum_to_cluster_sizes(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    sizes = {r.cluster: r.n for r in segments.cluster_sizes(spark, tables).collect()}
    for job in (segments.risk_histogram, segments.age_histogram):
        rows = job(spark, tables).collect()
        sums = {}
        for r in rows:
            sums[r.cluster] = sums.get(r.cluster, 0) + r.n
        assert sums == sizes
        assert all(sum(1 for r in rows if r.cluster == c) == 20 for c in sizes)
