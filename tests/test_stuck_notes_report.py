import datetime as dt

from clinseg.plans.extraction import stuck_notes
from clinseg.plans.publish import stuck_notes_report


def test_report_holds_the_notes_that_always_failed(spark, sf, tmp_path):
    first = stuck_notes_report(spark, sf, str(tmp_path), dt.datetime(2025, 1, 1, 6)).collect()
    failed = {x.health_data_id: x for x in stuck_notes(spark, sf).collect() if x.attempts == x.failed}
    assert {x.health_data_id: (x.attempts, x.last_status, x.last_at) for x in first} == {k: (x.attempts, x.last_status, x.last_at) for k, x in failed.items()}
    assert first and all(x.last_error and x.first_at <= x.last_at and x.file_path for x in first)
    second = stuck_notes_report(spark, sf, str(tmp_path), dt.datetime(2025, 1, 2, 6)).collect()
    stored = spark.read.parquet(f"{tmp_path}/2025-01-01/060000/stuck_notes").collect()
    assert sorted(first) == sorted(second) == sorted(stored)
