"""Bounded samples of labelled documents, for fitting models on one machine."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, per_value: int = 2000, most_chars: int = 50_000) -> pd.DataFrame:
    """Distinct ``text, label`` of labelled documents, on the driver: no more than ``per_value`` with 0 and with 1.

    ``labels`` has ``doc_id`` and the 0 or 1 in ``column``.  The documents are drawn by a hash of their ids, so that
    the same tables give the same sample.  Null texts and texts over ``most_chars`` characters aren't drawn; this bounds
    the sample's size.  The result may lack a value, or be empty.
    """
    marked = labels.select(F.col("doc_id"), F.col(column).cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)")
    drawn = [marked.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value) for value in (0, 1)]
    texts = docs.select("doc_id", "text").filter(F.length("text") <= most_chars)
    return (
        texts.join(F.broadcast(reduce(DataFrame.union, drawn).dropDuplicates(["doc_id"])), "doc_id")
        .orderBy("doc_id", "text")
        .limit(2 * per_value)
        .select("text", "label")
        .toPandas()
        .drop_duplicates(ignore_index=True)
    )
