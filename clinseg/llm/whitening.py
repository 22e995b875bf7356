"""Embedding whitening: uncorrelated leading components of equal variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.llm.spectrum import leading_eigenpairs
from clinseg.session import new_work_dir
from clinseg.sources.sinks import write_table
from clinseg.sources.tables import read_table

#: Steps a unit in which the entries of a vector are counted.
STEPS = 256
COMPONENTS = 4


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs, all of it as large as a vector or a few of them.

    ``n`` distinct vectors with the sums ``sums`` were fitted.  ``variances`` are those of the components, falling, and
    ``axes`` their unit vectors as columns.  ``total`` is the variance over all dimensions.  ``identity_error`` is the
    largest entry by which the covariance of the whitened vectors differs from the identity.
    """

    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    axes: np.ndarray
    total: float
    identity_error: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        whole = np.array([float(x // self.n) for x in self.sums])
        part = np.array([x % self.n / self.n for x in self.sums])
        return steps.astype(float) - whole - part

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.axes / np.sqrt(self.variances)


def in_steps(vector: Column) -> Column:
    """The vector's entries as whole numbers of steps, rounded down; null if it has no entries or one that isn't a finite number."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when((F.size(vector) > 0) & finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(fit: DataFrame, size: int) -> tuple[int, ...]:
    """The exact sum of each dimension; high and low halves are summed apart, so that none overflows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * size
        for batch in batches:
            steps = _matrix(batch.column(0), size)
            high, low = (steps >> 32).sum(axis=0), (steps & 0xFFFFFFFF).sum(axis=0)
            total = [t + (int(h) << 32) + int(x) for t, h, x in zip(total, high, low, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([Decimal(x) for x in total], pa.decimal128(38, 0))], ["i", "sum"])

    found = fit.mapInArrow(add, "i int, sum decimal(38,0)").groupBy("i").agg(F.sum("sum").alias("sum")).collect()
    return tuple(int(x["sum"]) for x in sorted(found))


def _covariance(fit: DataFrame, n: int, size: int, of, width: int) -> np.ndarray:
    """The mean of ``x xᵀ`` over the rows ``x`` that ``of`` makes of the vectors, which it has to centre."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = of(_matrix(batch.column(0), size))
            total += rows.T @ rows
        row, column = np.divmod(np.arange(width * width, dtype=np.int32), np.int32(width))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.ravel())], ["i", "j", "sum"])

    entries = fit.mapInArrow(add, "i int, j int, sum double").groupBy("i", "j").agg(F.sum("sum").alias("sum")).collect()
    found = np.zeros((width, width))
    for i, j, total in entries:
        found[i, j] = total / n
    return found


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every distinct vector of ``vectors``, in steps of 1/``STEPS``; null if none remains.

    Vectors that are null or empty, or hold a null or a number that isn't finite, are left out, and so are those of another
    length than most distinct vectors have (the longer length of two that are as frequent).  There are fewer components than
    asked for if the vectors vary in fewer directions.  The vectors stay on the executors; sums and a matrix of their length
    go to the driver.
    """
    spark = vectors.sparkSession
    steps = vectors.select(in_steps(F.col(column)).alias("steps")).filter("steps is not null").distinct()
    distinct = write_table(steps, new_work_dir(spark, "whitening"))
    lengths = distinct.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not lengths:
        return None
    size, n = lengths
    fit = distinct.filter(F.size("steps") == size)
    start = Whitening(n, _sums(fit, size), np.zeros(0), np.zeros((size, 0)), 0.0, 0.0)
    covariance = _covariance(fit, n, size, start.centred, size)
    variances, axes = leading_eigenpairs(covariance, components)
    found = Whitening(n, start.sums, variances, axes, float(np.trace(covariance)), 0.0)
    if not len(variances):
        return found
    error = np.abs(_covariance(fit, n, size, found.whitened, len(variances)) - np.eye(len(variances))).max()
    return Whitening(n, found.sums, variances, axes, found.total, float(error))


def whiten(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """Every row whose vector can be used, with ``deviation`` and ``whitened``, which has a number for each component.

    ``deviation`` is the exact sum of (n x - S)² over the dimensions, for a vector x in steps and the sums S of the n fitted
    vectors; null if it is too large for a long.  Columns of ``vectors`` with these names are replaced.
    """
    sums = np.array([(x + (1 << 63)) % (1 << 64) - (1 << 63) for x in fitted.sums], dtype=np.int64)

    @F.pandas_udf("deviation long, whitened array<double>")
    def of(steps: pd.Series) -> pd.DataFrame:
        if not len(steps):
            return pd.DataFrame({"deviation": pd.Series(dtype="Int64"), "whitened": pd.Series(dtype=object)})
        rows = np.stack(steps.to_numpy())
        roughly = ((fitted.centred(rows) * fitted.n) ** 2).sum(axis=1)
        with np.errstate(over="ignore"):  # differences that fit are right even if their parts overflow
            exact = ((rows * np.int64(fitted.n) - sums) ** 2).sum(axis=1)
        return pd.DataFrame({"deviation": pd.Series(exact, dtype="Int64").mask(roughly >= 2.0**63), "whitened": list(fitted.whitened(rows))})

    kept = [x for x in vectors.columns if x.lower() not in ("deviation", "whitened")]
    steps = in_steps(F.col(column))
    usable = vectors.filter(F.size(steps) == len(fitted.sums))
    return usable.withColumn("whitened", of(steps)).select(*kept, "whitened.deviation", "whitened.whitened")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each embedding and leading component: ``vec_id, component, n, deviation, whitened, explained, identity_error``."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    fitted = fit_whitening(vectors, "embedding")
    if not fitted:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*(F.lit(float(x / fitted.total)) for x in fitted.variances)).cast("array<double>")
    # the outer form, since Spark would run the Python function a second time to filter for the plain one
    parts = whiten(vectors, "embedding", fitted).select("vec_id", "deviation", F.posexplode_outer("whitened").alias("at", "whitened")).filter("at is not null")
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )
