"""Stored tables: upserts, withdrawn dates, the named table, views, audit log and strict parsing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir, new_workspace
from airloom.functions.numeric import number_from_text
from airloom.operators import legacy
from airloom.operators.landing import air_records, with_verdicts
from airloom.plans import storage
from airloom.plans.legacy import append_audit
from airloom.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA
from airloom.sinks import catalog, store
from airloom.streaming.history import read_history, update_history


def _features(spark, rows):
    """Feature rows with only (city, day, index) given."""
    at = FEATURE_COLUMNS.index
    made = []
    for city, day, aqi in rows:
        row = [None] * len(FEATURE_COLUMNS)
        row[at("timestamp")], row[at("city")], row[at("aqi")] = dt.datetime(2024, 12, day, 5), city, float(aqi)
        made.append(tuple(row))
    return spark.createDataFrame(made, FEATURE_SCHEMA)


def _stored(spark, path):
    return sorted((r.city, r.timestamp.day, r.aqi) for r in store.read_features(spark, path).collect())


def test_upsert_replaces_adds_and_withdraws(spark):
    ws = new_workspace(spark, "test_upsert")
    path = f"{ws}/table"
    store.upsert(_features(spark, [("a", 1, 10), ("b", 1, 20), ("a", 2, 30), ("a", 3, 40)]), path, f"{ws}/staging")
    batch, gone = _features(spark, [("a", 1, 11), ("c", 1, 5), ("c", 1, 7)]), _features(spark, [("a", 2, 0)])
    for _ in range(2):
        store.upsert(batch, path, f"{ws}/staging", delete_keys=gone)
        assert _stored(spark, path) == [("a", 1, 11.0), ("a", 3, 40.0), ("b", 1, 20.0), ("c", 1, 7.0)]
    assert not os.listdir(f"{ws}/staging")


def test_stored_scan_is_pruned_to_dates(spark):
    ws = new_workspace(spark, "test_prune")
    store.write_features(_features(spark, [("a", d, d) for d in range(1, 9)]), f"{ws}/table")
    day = dt.date(2024, 12, 3)
    scan = spark.read.schema(store.STORED_SCHEMA).parquet(f"{ws}/table").where(store.on_dates(store.PARTITION_COLUMN, [day]))
    assert len(scan.inputFiles()) > 1 and scan.count() == 1
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_named_table_returns_stored_rows_and_stays(spark, data_root):
    first = storage.feature_table_create(spark, f"{data_root}/sf0.001").collect()
    rows = spark.table(catalog.table_name()).count()
    assert rows > 0 and len(first) == len(FEATURE_COLUMNS)
    again = storage.feature_table_create(spark, f"{data_root}/sf0.01").collect()
    assert spark.table(catalog.table_name()).count() == rows
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_existing_training_view_stays(spark):
    catalog.create_training_view(_features(spark, [("a", 1, 1), ("a", 2, 1)]))
    catalog.create_training_view(_features(spark, [("b", 1, 1)]), replace=False)
    assert spark.table(catalog.TRAINING_VIEW_NAME).count() == 2


def test_failed_store_keeps_the_backup_and_a_retry_replaces_it(spark, monkeypatch):
    rows, ws = _features(spark, [("a", 1, 1), ("a", 2, 2)]), new_workspace(spark, "test_backup")

    def fails(*args, **kwargs):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(store, "upsert", fails)
        first = storage.store_with_backup(rows, ws, storage.batch_name(rows)).first()
    second = storage.store_with_backup(rows, ws, storage.batch_name(rows)).first()
    assert (first.stored, second.stored) == (False, True)
    assert first.csv_backup == second.csv_backup and second.backed_up_rows == 2


def test_audit_table_keeps_its_newest_entries(spark):
    start = dt.datetime(2024, 1, 1)
    audit = f"{new_workspace(spark, 'test_audit')}/audit"
    schema = "logged_at timestamp, stage string, status string, detail string"
    for part in range(3):
        rows = [(start + dt.timedelta(hours=part * 100 + i), "stage1", "success", None) for i in range(100)]
        append_audit(spark.createDataFrame(rows, schema), audit)
    kept = spark.read.parquet(audit)
    assert kept.count() == 200 and kept.agg(F.min("logged_at")).first()[0] == start + dt.timedelta(hours=100)


def test_bodies_numbers_and_times_must_be_complete(spark):
    good = '{"status":"ok","data":{"aqi":%s}}'
    bodies = [good % "12", good % '"12"', good % '"12d"', good % "1" + " junk", good % "1" + ",null", "", None]
    landed = spark.createDataFrame(
        [("c", dt.datetime(2024, 12, 1, i), "airq", b, dt.datetime(2024, 12, 2)) for i, b in enumerate(bodies)],
        "city string, fetched_at_utc timestamp, provider string, body string, ingested_at timestamp",
    )
    found = air_records(with_verdicts(landed)).orderBy("fetched_at_utc").collect()
    assert [r.aqicn.aqi for r in found] == [12.0, 12.0, None]

    texts = ["12", " -1.5e3", "12d", "NaN", "0x1", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(number_from_text(F.col("t"))).collect()
    assert [r[0] for r in got] == [12.0, -1500.0, None, None, None, None, None]

    times = ["2024-12-01T10:00:00+00:00", "2024", "T10:00", "2024-12-01T10:00:00"]
    lines = [("h/f.csv", 1, "timestamp,city,aqi")] + [("h/f.csv", i + 2, f'{t},"A, b",12d') for i, t in enumerate(times)]
    rows, ragged = legacy.parse(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    typed = legacy.coerce(rows).orderBy("line_no").collect()
    assert [r.timestamp for r in typed] == [dt.datetime(2024, 12, 1, 10), None, None, None]
    assert {(r.city, r.aqi) for r in typed} == {("A, b", None)} and ragged.count() == 0


def test_late_readings_correct_the_history_after_them(spark):
    ensure_checkpoint_dir(spark)
    ws, start = new_workspace(spark, "test_history"), dt.datetime(2024, 12, 1)
    values = [None if i % 7 == 0 else float(i) for i in range(120)]
    rows = [("a", start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    late = set(range(3, 120, 11))
    parts = [[r for i, r in enumerate(rows) if i not in late and i < 70], [r for i, r in enumerate(rows) if i in late or i >= 70]]
    for batch_id, part in enumerate(parts):
        update_history(spark.createDataFrame(part, "city string, timestamp timestamp, aqi double"), batch_id, ws, 36_000)
    found = read_history(spark, f"{ws}/history").orderBy("timestamp").collect()
    expected = [[v for v in values[max(0, i - 48) : i] if v is not None] for i in range(120)]
    assert [r.aqi_history for r in found] == expected
