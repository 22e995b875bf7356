"""Reading the catalog tables of a folder of Parquet tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Any DataFrame with the same columns, for
example one read over JDBC, can stand in for a table in every operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinseg import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema."""
    reader = spark.read
    known = schemas.TABLES.get(name)
    if known is not None:
        reader = reader.schema(known.schema)
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).health_record``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)


class AppendableTable:
    """A table read as a base snapshot plus an append folder, written by appending.

    The base (for example a nightly export) is never rewritten; new rows go to
    ``delta_path`` in one commit per append.  Readers see both, so anti-joins
    against :meth:`read` make a replayed load insert nothing.
    """

    def __init__(self, spark: SparkSession, name: str, base_paths, delta_path: str):
        self.spark = spark
        self.name = name
        self.base_paths = [p for p in base_paths if p]
        self.delta_path = delta_path
        self.schema = schemas.TABLES[name].schema

    def _delta_exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.delta_path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def read(self) -> DataFrame:
        paths = list(self.base_paths) + ([self.delta_path] if self._delta_exists() else [])
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def appended(self) -> DataFrame:
        """The rows appended so far, without the base snapshot."""
        if not self._delta_exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.delta_path)

    def append(self, rows: DataFrame) -> None:
        """Append rows (already materialized by the caller) in one commit."""
        cols = [c for c in self.schema.fieldNames()]
        rows.select(*cols).write.mode("append").parquet(self.delta_path)


def appendable_catalog(spark: SparkSession, tables_dir: str, work_dir: str, names) -> dict:
    """Appendable views of catalog tables: base from ``tables_dir``, appends under ``work_dir``."""
    return {n: AppendableTable(spark, n, [table_path(tables_dir, n)], f"{work_dir.rstrip('/')}/{n}") for n in names}
