"""Jobs that write: table creation, landing, publishing, idempotent loads, label write-back, inference."""

import datetime as dt
import os
import tempfile

from clinseg import schemas
from clinseg.plans import catalog, publish
from clinseg.sources.tables import Tables, appendable_catalog

RUN_TS = dt.datetime(2025, 1, 1)
RUN_DATE = dt.date(2025, 1, 1)


def test_init_tables_creates_missing_only(spark):
    root = tempfile.mkdtemp(prefix="clinseg-init-")
    created = schemas.init_tables(spark, root)
    assert set(created) == set(schemas.TABLES)
    assert schemas.init_tables(spark, root) == []
    back = spark.read.parquet(os.path.join(root, "health_record"))
    assert back.schema == schemas.HEALTH_RECORD.schema and back.count() == 0


def test_catalog_reload_inserts_nothing(spark, sf):
    work = tempfile.mkdtemp(prefix="clinseg-catalog-")
    tables = appendable_catalog(spark, sf, work, catalog.CATALOG_TABLES)
    files = Tables(spark, sf).note_files
    first = catalog.catalog_listing(files, tables, RUN_TS, RUN_DATE)
    inserted = first["health_record"].count()
    assert inserted > 0 and first["patient"].count() > 0
    second = catalog.catalog_listing(files, tables, RUN_TS, RUN_DATE)
    assert second["health_record"].count() == 0 and second["patient"].count() == 0
    ids = tables["health_record"].read().select("health_data_id")
    assert ids.count() == ids.distinct().count()
    orphans = tables["health_record"].read().join(tables["patient"].read(), "customer_id", "left_anti")
    new_orphans = orphans.join(first["health_record"], "health_data_id", "left_semi")
    assert new_orphans.count() == 0


def test_publish_overwrites_only_its_run(spark, sf):
    prefix = os.path.join(tempfile.mkdtemp(prefix="clinseg-publish-"), "reports")
    a = dt.datetime(2025, 1, 1, 10, 0, 0)
    b = dt.datetime(2025, 1, 2, 11, 30, 5)
    first = {r.report: r for r in publish.publish_reports(spark, sf, prefix, a).collect()}
    assert len(first) == 12 and all(r.ok for r in first.values())
    assert first["cluster_sizes"].path == f"{prefix}/2025-01-01/100000/cluster_sizes"
    publish.publish_reports(spark, sf, prefix, b)
    again = {r.report: r for r in publish.publish_reports(spark, sf, prefix, a).collect()}
    assert {k: v.row_count for k, v in again.items()} == {k: v.row_count for k, v in first.items()}
    assert os.path.isdir(f"{prefix}/2025-01-02/113005/cluster_sizes")
    for name, r in first.items():
        assert spark.read.parquet(r.path).count() == r.row_count


def test_partitioned_features_round_trip(spark, sf):
    from clinseg.plans import lookups

    target = os.path.join(tempfile.mkdtemp(prefix="clinseg-parts-"), "health_feature")
    counts = {r.feature_type: r.row_count for r in lookups.features_partitioned_write(spark, sf, target).collect()}
    source = Tables(spark, sf).health_feature
    back = spark.read.schema(source.schema).parquet(target).select(*source.columns)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    assert counts == {r.feature_type: r["count"] for r in source.groupBy("feature_type").count().collect()}
    assert {f"feature_type={t}" for t in counts} <= set(os.listdir(target))


def test_clustered_layout_sorted_files(spark, sf):
    import pyarrow.parquet as pq
    from clinseg.plans import lookups

    target = tempfile.mkdtemp(prefix="clinseg-layout-")
    lookups.clustered_write(spark, sf, target, partitions=4)
    folder = os.path.join(target, "health_record")
    seen = {}
    for name in sorted(os.listdir(folder)):
        if not name.endswith(".parquet"):
            continue
        keys = pq.read_table(os.path.join(folder, name), columns=["customer_id"]).column(0).to_pylist()
        present = [k for k in keys if k is not None]
        assert present == sorted(present) and keys[:len(present)] == present
        for k in set(present):
            assert k not in seen, "one customer's rows span two files"
            seen[k] = name
    assert spark.read.parquet(folder).count() == Tables(spark, sf).health_record.count()


def test_clustered_layout_splits_heavy_customers(spark, sf, tmp_path):
    from clinseg.plans import lookups

    lookups.clustered_write(spark, sf, str(tmp_path), partitions=40)
    rows = spark.read.parquet(f"{tmp_path}/health_record").selectExpr("customer_id", "_metadata.file_name as file")
    files = {r[0]: r[1] for r in rows.groupBy("customer_id").agg({"file": "approx_count_distinct"}).collect()}
    assert files["CUST"] > 1 and max(n for customer, n in files.items() if customer not in ("CUST", None)) == 1
