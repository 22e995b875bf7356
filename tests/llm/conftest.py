import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table of (doc_id, text) pairs, with further columns whose names operators may use."""

    def build(rows) -> DataFrame:
        extra = ("en", "src", 1, "x", "y", "z", 0)
        schema = "doc_id long, text string, lang string, source string, n_chars long, component_id string, words string, node string, count long"
        return spark.createDataFrame([(*row, *extra) for row in rows], schema)

    return build
