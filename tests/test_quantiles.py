import random

import numpy as np
import pytest

from clinseg.operators.reports import group_quantiles


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_quantiles_equal_those_of_all_rows(spark, partitions):
    dice = random.Random(partitions)
    groups = {"a": [round(dice.random(), 2) for _ in range(500)], "b": [dice.random() for _ in range(301)], "c": [0.5], "d": [1.0, 2.0], "e": [3.0] * 9 + [4.0], "f": [1.0, 2.0, 4.0, 10.0]}
    rows = [(group, x) for group, values in groups.items() for x in values]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        counts = spark.createDataFrame(rows, "name string, x double").groupBy("name", "x").count().withColumnRenamed("count", "n")
        found = {x.name: x for x in group_quantiles(counts, ["name"], "x", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert set(found) == set(groups)
    for group, row in found.items():
        assert list(row)[1:] == pytest.approx(list(np.quantile(groups[group], [0, 0.25, 0.5, 0.75, 1])), abs=1e-12)
