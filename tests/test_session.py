"""Work folders and lineage cuts."""

from clinseg import session


def test_work_dirs_are_new_and_under_the_checkpoint_folder(spark):
    root = session.checkpoint_dir(spark)
    a, b = session.new_work_dir(spark, "job"), session.new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_cut_lineage_keeps_rows_and_drops_the_plan(spark):
    df = spark.range(0, 1000, numPartitions=4).selectExpr("id", "id * 2 AS twice").filter("id % 3 = 0")
    cut = session.cut_lineage(df)
    assert sorted(cut.collect()) == sorted(df.collect())
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "Range" not in plan


def test_now_has_no_zone(spark):
    assert session.now_ts().tzinfo is None
