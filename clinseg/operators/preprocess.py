"""Cleaning, category encoding and z-scoring of the feature matrix.

Every function takes an optional ``by`` list of grouping columns, so the
overall variant (no key) and the per-department variant are the same code:
statistics are computed with one ``groupBy(by)`` (partial aggregation, one row
per group), written, and joined back on the key.  Spark knows the size of a
written table and broadcasts it if it is small, so that the rows of a frequent
key stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinseg.session import cut_lineage, new_work_dir
from clinseg.sources.sinks import write_table

FEATURES = ("age", "risk_score", "gender_encoded", "department_encoded")
Z_NAMES = {"age": "z_age", "risk_score": "z_risk", "gender_encoded": "z_gender", "department_encoded": "z_department"}


def clean_matrix(matrix: DataFrame) -> DataFrame:
    """Drop rows without age or risk; missing gender becomes -1, missing category 'Unknown'."""
    return (
        matrix.filter(F.col("age").isNotNull() & F.col("risk_score").isNotNull())
        .withColumn("gender_encoded", F.coalesce(F.col("gender_encoded"), F.lit(-1)).cast("int"))
        .withColumn("disease_category", F.coalesce(F.col("disease_category"), F.lit("Unknown")))
    )


def category_codes(clean: DataFrame, by=None) -> DataFrame:
    """Add ``department_encoded``: 0-based rank of the disease category among the
    sorted distinct categories present (per group when ``by`` is given).

    The ranking window runs over the distinct (group, category) pairs only.
    """
    keys = list(by or [])
    distinct = clean.select(*keys, "disease_category").distinct()
    window = Window.partitionBy(*keys).orderBy("disease_category") if keys else Window.orderBy("disease_category")
    codes = distinct.withColumn("department_encoded", (F.dense_rank().over(window) - 1).cast("int"))
    return clean.join(_written(codes, "category_codes"), keys + ["disease_category"], "inner")


def _written(small: DataFrame, name: str) -> DataFrame:
    return write_table(small, new_work_dir(small.sparkSession, name))


def _z(x, mean, sd):
    return F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((x - mean) / sd)


def standardize(coded: DataFrame, by=None, columns=FEATURES) -> DataFrame:
    """Add z-scores of ``columns`` with the population deviation; a constant column gives 0.

    Overall, the means and deviations are one row of scalars and enter the
    plan as literals; per group, they are joined back on the group key.
    """
    keys = list(by or [])
    aggs = [F.avg(c).alias(f"_mean_{c}") for c in columns] + [F.stddev_pop(c).alias(f"_sd_{c}") for c in columns]
    if not keys:
        stats = coded.agg(*aggs).first()
        out = coded
        for c in columns:
            mean, sd = stats[f"_mean_{c}"], stats[f"_sd_{c}"]
            out = out.withColumn(Z_NAMES.get(c, f"z_{c}"),
                                 _z(F.col(c), F.lit(mean).cast("double"), F.lit(sd).cast("double")))
        return out
    out = coded.join(_written(coded.groupBy(*keys).agg(*aggs), "means"), keys, "inner")
    for c in columns:
        out = out.withColumn(Z_NAMES.get(c, f"z_{c}"), _z(F.col(c), F.col(f"_mean_{c}"), F.col(f"_sd_{c}")))
    return out.drop(*[f"_mean_{c}" for c in columns], *[f"_sd_{c}" for c in columns])


def standardized_matrix(matrix: DataFrame, by=None) -> DataFrame:
    """clean -> category codes -> z-scores, overall or inside each group of ``by``.

    The cleaned matrix (one narrow row per record) is cut from its lineage once,
    so the feature aggregation behind it runs a single time although codes,
    statistics and rows all read it.
    """
    return standardize(category_codes(cut_lineage(clean_matrix(matrix)), by), by)
