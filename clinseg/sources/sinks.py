"""Writing result tables.

Tables are written as Parquet under a folder the caller names (jobs use a
fresh folder under the shared checkpoint folder, see
:func:`clinseg.session.new_work_dir`).  Writes go through Spark's commit
protocol, so a job either leaves the whole table or no table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from storage.

    A partitioned table is read back with the written schema, so partition
    values keep their type (a text value '123' stays text).
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        reader = reader.schema(df.schema)
    return reader.parquet(path).select(*df.columns)

