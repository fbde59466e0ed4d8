"""Batch stages: idempotent appends, exact partition of the work queue,
resumption after a stopped write, and one clock reading per run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import processing
from stratus.operators.incremental import pending_rows
from stratus.plans import maintenance, stages
from stratus.sources.tables import Warehouse

AS_OF = dt.datetime(2025, 12, 1)


@pytest.fixture()
def wh(sf001, scratch_dir):
    return Warehouse.over(f"{scratch_dir}/wh", sf001)


def test_process_splits_queue_and_rerun_adds_nothing(spark, wh):
    queue = pending_rows(wh.read(spark, "raw_weather"), wh.read(spark, "clean_weather"))
    queued = {r.id for r in queue.select("id").collect()}
    first = stages.process_stage(spark, wh, AS_OF)
    clean_ids = {r.raw_id for r in first.rows.select("raw_id").collect()}
    reject_ids = {r.raw_id for r in wh.read_run(spark, "rejects", first.tags["rejects"]).collect()}
    assert clean_ids and reject_ids
    assert clean_ids | reject_ids == queued and not clean_ids & reject_ids
    second = stages.process_stage(spark, wh, AS_OF)
    assert second.rows.count() == 0
    assert wh.read_run(spark, "rejects", second.tags["rejects"]).count() == 0
    stamps = first.rows.select("processed_at").distinct().collect()
    assert [r.processed_at for r in stamps] == [AS_OF]


def test_process_resumes_after_a_stopped_write(spark, wh, sf001, scratch_dir):
    whole = stages.process_stage(spark, Warehouse.over(f"{scratch_dir}/once", sf001), AS_OF).rows.drop(
        "observed_date")
    wh.create_tables(spark, ("clean_weather", "rejects"))
    queue = pending_rows(wh.read(spark, "raw_weather"), wh.read(spark, "clean_weather"))
    partial = processing.clean_rows(processing.validate(queue), AS_OF).where(F.col("temp_f") > 60)
    wh.append(partial, "clean_weather", "stopped")
    stages.process_stage(spark, wh, AS_OF)
    added = wh.read_appended(spark, "clean_weather").drop("observed_date")
    assert added.groupBy("raw_id").count().where("count > 1").count() == 0
    cols = whole.columns
    assert sorted(map(tuple, added.select(*cols).collect())) == sorted(map(tuple, whole.select(*cols).collect()))


def test_ingest_and_aggregate_reruns_add_nothing(spark, wh):
    first = stages.ingest_stage(spark, wh, AS_OF)
    assert first.rows.count() > 0
    assert stages.ingest_stage(spark, wh, AS_OF).rows.count() == 0
    failures = wh.read_run(spark, "fetch_failures", first.tags["fetch_failures"])
    assert failures.where(F.col("error").rlike("key=[^*&'\"\\s]")).count() == 0
    agg = stages.aggregate_stage(spark, wh, AS_OF)
    assert agg.rows.count() > 0
    assert stages.aggregate_stage(spark, wh, AS_OF).rows.count() == 0


def test_full_run_stamps_every_audit_column_once(spark, wh):
    results = stages.full_run(spark, wh, AS_OF)
    audit = {(r.table_name, r.column_name): (r.distinct_values, r.stamped_at)
             for r in stages.audit_stamps(spark, wh, results).collect()}
    assert set(audit) == {("clean_weather", "processed_at"), ("weather_3day_agg", "aggregated_at"),
                          ("weather_3day_agg", "window_end"), ("rejects", "rejected_at")}
    assert all(v == (1, AS_OF) for v in audit.values())


def test_full_run_counts_rows_ingested_in_the_same_run(spark, sf001, scratch_dir):
    wh = Warehouse.over(f"{scratch_dir}/full", sf001)
    snaps = stages.full_run(spark, wh, AS_OF)["aggregate"].rows
    alone = stages.aggregate_stage(spark, Warehouse.over(f"{scratch_dir}/alone", sf001), AS_OF).rows
    got = {r.location: r.avg_temp_f for r in snaps.collect()}
    assert set(got) >= {r.location for r in alone.collect()}


def test_backfill_rerun_adds_nothing(spark, wh):
    first = stages.snapshot_backfill(spark, wh, dt.datetime(2025, 11, 1), dt.datetime(2025, 11, 10))
    assert first.rows.count() > 0
    again = stages.snapshot_backfill(spark, wh, dt.datetime(2025, 11, 1), dt.datetime(2025, 11, 10))
    assert again.rows.count() == 0


def test_replaying_a_tagged_write_replaces_it(spark, wh):
    first = stages.ingest_stage(spark, wh, AS_OF, tag="batch-000000000007").rows.count()
    stages.ingest_stage(spark, wh, AS_OF, tag="batch-000000000007")
    assert first > 0
    assert wh.read_appended(spark, "raw_weather").count() == first
    processed = stages.process_stage(spark, wh, AS_OF, tag="batch-000000000008").rows.count()
    stages.process_stage(spark, wh, AS_OF, tag="batch-000000000008")
    appended = wh.read_appended(spark, "clean_weather")
    assert appended.count() == processed
    assert appended.groupBy("raw_id").count().where("count > 1").count() == 0


def test_create_tables_reports_seeded_and_created_tables(spark, sf001):
    from stratus import jobs
    from stratus.sources.tables import read_declared

    got = {r.table_name: (r.columns, r.rows) for r in jobs.create_tables(spark, sf001).collect()}
    assert got["fetch_failures"] == (4, 0) and got["rejects"] == (5, 0)
    for table, columns in (("raw_weather", 5), ("clean_weather", 23), ("weather_3day_agg", 6)):
        assert got[table] == (columns, read_declared(spark, f"{sf001}/{table}.parquet", table).count())


def test_first_run_polls_and_needs_no_captured_responses(spark, scratch_dir):
    """A new warehouse that only knows its keys fills itself from one poll."""
    from stratus.sources.fetch import ReplayTransport, fetch_payloads
    from tests.test_payloads import CASES

    keys = spark.createDataFrame([("1000",), ("1000",), ("2000",), ("3000",)], "location string")
    keys.write.parquet(f"{scratch_dir}/locations.parquet")
    # Made-up answers: one good, one failing with a credential in its error, one without a body.
    transport = ReplayTransport({"1000": (200, CASES["good"], None), "2000": (500, None, "GET /?key=secret&q=2000"), "3000": (200, None, None)})
    as_of = dt.datetime(2026, 4, 19)
    wh = Warehouse.over(f"{scratch_dir}/wh", scratch_dir, tables=("locations",))
    run = stages.full_run(spark, wh, as_of, poll=lambda k: fetch_payloads(k, transport))
    assert [(r.location, r.fetched_at) for r in run["ingest"].rows.collect()] == [("1000", as_of)]
    assert [(r.location, r.avg_temp_f) for r in run["aggregate"].rows.collect()] == [("1000", 68.0)]
    failures = {r.location: (r.status, r.error) for r in wh.read_appended(spark, "fetch_failures").collect()}
    assert set(failures) == {"2000", "3000"} and "secret" not in failures["2000"][1]
    assert stages.full_run(spark, wh, as_of, poll=lambda k: fetch_payloads(k, transport))["ingest"].rows.count() == 0


def test_rebuilt_clean_table(spark, sf001, scratch_dir):
    """Every good payload gives one row, times and orphans stay, and a second
    rebuild changes nothing."""
    from stratus.operators.processing import required_fields

    wh = Warehouse.over(f"{scratch_dir}/wh", sf001)
    raw, old = wh.read(spark, "raw_weather"), wh.read(spark, "clean_weather")
    rows = maintenance.clean_rebuild(spark, wh, dt.datetime(2025, 12, 1))
    good = {r.id for r in required_fields(raw).where("size(errors) = 0").collect()}
    ids = {r.id for r in raw.select("id").collect()}
    stamps = {}
    for r in old.select("raw_id", "processed_at").collect():
        stamps[r.raw_id] = min(stamps.get(r.raw_id, r.processed_at), r.processed_at)
    got = rows.collect()
    assert sorted(r.raw_id for r in got if r.raw_id in ids) == sorted(good)
    assert all(r.processed_at == stamps[r.raw_id] for r in got if r.raw_id in ids and r.raw_id in stamps)
    orphans = [r.raw_id for r in old.select("raw_id").collect() if r.raw_id not in ids]
    assert sorted(r.raw_id for r in got if r.raw_id not in ids) == sorted(orphans)

    second = maintenance.clean_rebuild(spark, wh, dt.datetime(2026, 1, 1))
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, got))
    assert {r.raw_id for r in wh.read(spark, "rejects").collect()} == ids - good
