"""File-name parsing, catalog rows, corpus numbering and idempotent loads."""

import datetime as dt

from pyspark.sql import Row

from clinseg.operators import ingest as ig
from clinseg.operators import maintenance as mt

RUN_TS = dt.datetime(2025, 1, 1)
RUN_DATE = dt.date(2025, 1, 1)


def test_parse_note_filenames(spark):
    paths = [
        "gs://b/clinical_notes/CUST_000007_note_20200105.json",
        "gs://b/clinical_notes/CUST_000007_note_2020-01-05.json",
        "gs://b/clinical_notes/sub/CUST_000007_20200105.json",
        "gs://b/clinical_notes/C9_note_20201340.json",
        "gs://b/clinical_notes/C9.json",
        "gs://b/clinical_notes/C9_note_2020-1-5.json",
    ]
    listing = spark.createDataFrame([Row(path=p, length=10) for p in paths])
    got = {r.path: (r.customer_id, r.collection_date, r.file_name)
           for r in ig.parse_note_filenames(listing, RUN_DATE).collect()}
    assert got[paths[0]] == ("CUST_000007", dt.date(2020, 1, 5), "CUST_000007_note_20200105")
    assert got[paths[1]][:2] == ("CUST_000007", dt.date(2020, 1, 5))
    assert got[paths[2]][:2] == ("CUST", dt.date(2020, 1, 5))
    assert got[paths[3]][:2] == ("C9", RUN_DATE)
    assert got[paths[4]][:2] == ("C9", RUN_DATE)
    assert got[paths[5]][:2] == ("C9", dt.date(2020, 1, 5))


def test_catalog_records_sizes_and_suffix(spark):
    listing = spark.createDataFrame([
        Row(path="x/A_note_20200101.json", length=2048), Row(path="x/B_note_20200101.json", length=0),
        Row(path="x/C_note_20200101.JSON", length=5), Row(path="x/_D_note_20200101.json", length=5),
        Row(path="x/E_note_20200101.json.tmp", length=5)])
    rows = {r.file_path: r for r in ig.catalog_records(listing, RUN_TS, RUN_DATE).collect()}
    assert set(rows) == {"x/A_note_20200101.json", "x/B_note_20200101.json", "x/_D_note_20200101.json"}
    assert rows["x/A_note_20200101.json"].file_size_kb == 2.0
    assert rows["x/B_note_20200101.json"].file_size_kb is None
    assert rows["x/A_note_20200101.json"].processed_flag == "FALSE"


def test_customer_ids_in_source_order(spark):
    corpus = spark.createDataFrame([Row(idx="b", note="1", pos=10), Row(idx="a", note="2", pos=11),
                                    Row(idx="b", note="3", pos=12), Row(idx="B", note=None, pos=5)])
    rows = ig.assign_customer_ids(ig.dedup_keep_first(corpus)).orderBy("pos").collect()
    assert [(r.idx, r.customer_id, r.row_number) for r in rows] == [
        ("B", "CUST_000000", 0), ("b", "CUST_000001", 1), ("a", "CUST_000002", 2)]


def test_customer_ids_are_gap_free_across_partitions(spark):
    corpus = spark.range(0, 5000, numPartitions=7).selectExpr(
        "cast(id * 3 as string) as idx", "'n' as note", "id * 3 as pos")
    rows = ig.assign_customer_ids(corpus.repartition(5)).select("pos", "row_number").collect()
    assert sorted(r.row_number for r in rows) == list(range(5000))
    assert all(r.row_number == r.pos // 3 for r in rows)
    assert ig.assign_customer_ids(corpus.limit(1)).first().customer_id == "CUST_000000"


def test_ids_never_truncated(spark):
    from pyspark.sql import functions as F
    df = spark.range(1).select(F.format_string("CUST_%06d", F.lit(1234567)).alias("c"))
    assert df.first().c == "CUST_1234567"


def test_note_dates_repeatable_and_in_range(spark):
    rows = spark.range(0, 3000).selectExpr("cast(id as string) as idx")
    a = {r.idx: r.note_date for r in ig.assign_note_dates(rows).collect()}
    b = {r.idx: r.note_date for r in ig.assign_note_dates(rows.repartition(3)).collect()}
    assert a == b
    assert min(a.values()) >= dt.date(2018, 1, 1) and max(a.values()) <= dt.date(2023, 12, 31)


def test_second_load_inserts_nothing(spark):
    listing = spark.createDataFrame([Row(path="x/A_note_20200101.json", length=5),
                                     Row(path="x/B_note_20200101.json", length=5)])
    records = ig.catalog_records(listing, RUN_TS, RUN_DATE)
    first = mt.new_by_key(records, records.limit(0), "health_data_id")
    assert first.count() == 2
    assert mt.new_by_key(records, first, "health_data_id").count() == 0


def test_note_documents_payload(spark):
    import json
    notes = spark.createDataFrame([Row(customer_id="CUST_000001", note_date=dt.date(2020, 1, 5), text=None),
                                   Row(customer_id="CUST_000002", note_date=dt.date(2021, 2, 3), text="é °C")])
    docs = {r.customer_id: r for r in ig.note_documents(notes, "gs://b/clinical_notes").collect()}
    assert docs["CUST_000001"].file_path == "gs://b/clinical_notes/CUST_000001_note_20200105.json"
    assert json.loads(docs["CUST_000001"].payload) == {"customer_id": "CUST_000001", "note_date": "2020-01-05",
                                                       "text": None}
    assert json.loads(docs["CUST_000002"].payload)["text"] == "é °C"


def test_blank_notes_dropped(spark):
    texts = spark.createDataFrame([Row(path=str(i), status="ok", text=t) for i, t in
                                   enumerate(["", " \t\n", "  ", None, " x "])])
    assert [r.text for r in ig.drop_blank_notes(texts).collect()] == [" x "]
