"""Replacing, repairing, moving and compacting a warehouse's tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.operators import quality
from stratus.operators.rollup import with_observed_at
from stratus.plans import maintenance, stages
from stratus.schemas import PARTITION_COLUMN
from stratus.sources import generations
from stratus.sources.tables import Warehouse

TABLES = ("raw_weather", "clean_weather", "weather_3day_agg")
AS_OF = dt.datetime(2025, 12, 1)


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(params=["sf0.01", "odd"])
def wh(request, table_dirs, scratch_dir):
    found = [d for d in table_dirs if d.endswith(request.param)]
    if not found:
        pytest.skip("table set not present")
    return Warehouse.over(f"{scratch_dir}/wh", found[0])


def test_replaced_rows_are_all_that_the_next_read_gives(spark, wh):
    stages.process_stage(spark, wh, AS_OF)
    raw = wh.read(spark, "raw_weather")
    few = raw.where("location = '1001'").limit(3)
    wh.replace(spark, {"raw_weather": few, "clean_weather": with_observed_at(wh.read(spark, "clean_weather").limit(0))})
    assert wh.read(spark, "raw_weather").count() == few.count()
    assert wh.read(spark, "clean_weather").count() == 0
    wh.append(raw.limit(2), "raw_weather", "later")
    assert wh.read(spark, "raw_weather").count() == few.count() + 2


def test_a_run_that_stops_before_the_switch_changes_nothing(spark, wh, monkeypatch):
    before = rows(wh.read(spark, "clean_weather"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr("stratus.sources.tables.publish", stop)
        with pytest.raises(RuntimeError):
            maintenance.repair_warehouse(spark, wh)
    assert rows(wh.read(spark, "clean_weather")) == before


def test_repair(spark, wh):
    raw = {r.id: r for r in wh.read(spark, "raw_weather").collect()}
    cleaned = defaultdict(list)
    for r in wh.read(spark, "clean_weather").collect():
        cleaned[r.raw_id].append((r.processed_at, r.id))
    got = maintenance.repair_warehouse(spark, wh).collect()
    assert len(got) == len(raw)
    for r in got:
        old = raw[r.id]
        marker = (old.processed_at or min(cleaned[r.id])[0]) if r.id in cleaned else None
        assert tuple(r) == (old.id, old.location, old.fetched_at, marker, old.payload)
    assert {r.raw_id: r.id for r in wh.read(spark, "clean_weather").collect()} == {k: min(v)[1] for k, v in cleaned.items()}

    tables = {t: wh.read(spark, t) for t in TABLES[:2]}
    assert quality.duplicate_key_check(tables).count() == 0
    assert quality.marker_consistency_check(*tables.values()).count() == 0
    before = [rows(t) for t in tables.values()]
    maintenance.repair_warehouse(spark, wh)
    assert [rows(wh.read(spark, t)) for t in TABLES[:2]] == before


def stable(*parts):
    digest = hashlib.md5(":".join(parts).encode()).hexdigest()
    return "-".join([digest[:8], digest[8:12], digest[12:16], digest[16:20], digest[20:]])


def text(time):
    return time.strftime("%Y-%m-%d %H:%M:%S.%f")


def test_stable_ids(spark, wh):
    raw = {r.id: r for r in wh.read(spark, "raw_weather").drop("payload").collect()}
    clean = {r.id: r for r in wh.read(spark, "clean_weather").collect()}
    snapshots = wh.read(spark, "weather_3day_agg")
    utc = {r.id: r for r in snapshots.select("id", "location", "aggregated_at", F.to_utc_timestamp("window_end", F.current_timezone()).cast("timestamp_ntz").alias("end")).collect()}
    new = {("raw_weather", i): stable("raw", r.location, text(r.fetched_at)) for i, r in raw.items()}
    source = {i: new.get(("raw_weather", r.raw_id)) or stable("raw", r.location, text(r.fetched_at)) for i, r in clean.items()}
    new |= {("clean_weather", i): stable("clean", source[i]) for i in clean}
    new |= {("weather_3day_agg", i): stable("agg", r.location, text(r.end)) for i, r in utc.items()}
    first = {}
    for i, r in clean.items():
        key = ("clean_weather", new["clean_weather", i])
        first[key] = min(first.get(key, (r.processed_at, i)), (r.processed_at, i))
    referred = {clean[i].raw_id for _, i in first.values()}
    for i, r in raw.items():
        key, order = ("raw_weather", new["raw_weather", i]), (i not in referred, r.processed_at is None, r.processed_at or AS_OF, i)
        first[key] = min(first.get(key, order), order)
    for i, r in utc.items():
        key = ("weather_3day_agg", new["weather_3day_agg", i])
        first[key] = min(first.get(key, (r.aggregated_at, i)), (r.aggregated_at, i))
    want = {(table, old, fresh, first[table, fresh][-1] == old) for (table, old), fresh in new.items()}

    got = [tuple(r) for r in maintenance.adopt_stable_ids(spark, wh).collect()]
    assert len(got) == len(want) and set(got) == want
    for table in TABLES:
        assert sorted(r.id for r in wh.read(spark, table).collect()) == sorted(fresh for t, _, fresh, kept in want if t == table and kept)
    assert {r.raw_id for r in wh.read(spark, "clean_weather").collect()} == set(source.values())
    assert all(r.old_id == r.new_id and r.kept for r in maintenance.adopt_stable_ids(spark, wh).collect())


def test_stable_ids_bring_only_copied_payloads_together(spark, wh, monkeypatch):
    raw = wh.read(spark, "raw_weather")
    copied = raw.groupBy("id").count().where("count > 1")
    merged = raw.count() - raw.select("location", "fetched_at").distinct().count()
    moved, distinct_raw = [], maintenance.incremental.distinct_raw

    def watched(rows, *columns):
        if not columns:
            moved.append(rows.count())
        return distinct_raw(rows, *columns)

    monkeypatch.setattr(maintenance.incremental, "distinct_raw", watched)
    maintenance.adopt_stable_ids(spark, wh)
    assert copied.count() > 0 and copied.count() <= sum(moved) <= 2 * merged < raw.count()


def appended(spark, data_dir, scratch_dir, pieces=3):
    """The tables' first days, stored as several appends."""
    given, own = Warehouse.over(f"{scratch_dir}/given", data_dir), Warehouse(root=f"{scratch_dir}/own")
    for table in TABLES:
        whole = given.read(spark, table)
        whole = whole.where(f"{'window_end' if table == 'weather_3day_agg' else 'fetched_at'} < '2025-09-08'")
        whole = with_observed_at(whole) if table == "clean_weather" else whole
        for i in range(pieces):
            own.append(whole.where(F.pmod(F.xxhash64("id"), F.lit(pieces)) == i), table, f"part-{i}")
    return own


def test_compaction_keeps_every_row(spark, sf001, scratch_dir):
    own = appended(spark, sf001, scratch_dir)
    before = {t: rows(own.read(spark, t)) for t in TABLES}
    report = maintenance.compact_tables(spark, own, max_rows=20).collect()
    assert {t: rows(own.read(spark, t)) for t in TABLES} == before
    assert sum(r["rows"] for r in report) == sum(map(len, before.values()))
    assert any(r.files_before > r.files_after for r in report)
    for r in report:
        assert r.files_after == 1 if r["rows"] <= 20 else r.files_after <= 2 * -(-r["rows"] // 20)
    for t in TABLES:
        assert own.stored(t).files(spark).agg(F.max("rows")).first()[0] <= 20
        assert not own.compact(spark, t, max_rows=20)


def test_each_table_is_read_once_before_and_once_after_compaction(spark, sf001, scratch_dir, monkeypatch):
    own = appended(spark, sf001, scratch_dir)
    timeless = own.read(spark, "clean_weather").limit(6).withColumn("last_updated", F.lit("not a time"))
    timeless = spark.createDataFrame(timeless.collect() * 2, timeless.schema)  # copies, filed under no date
    for i in range(2):
        own.append(with_observed_at(timeless), "clean_weather", f"timeless-{i}")
    before = {(t, *r) for t in TABLES for r in own.stored(t).files(spark).groupBy(PARTITION_COLUMN[t]).agg(F.sum("rows"), F.count("*")).collect()}
    listed, read = [], generations.StoredTable.read

    def watched(table, *args):
        listed.append(table.name)
        return read(table, *args)

    monkeypatch.setattr(generations.StoredTable, "read", watched)
    report = maintenance.compact_tables(spark, own).collect()
    assert sorted(listed) == sorted(2 * TABLES)
    assert {r[:4] for r in report} == before and {r.files_after for r in report} == {1}
    assert any(r.partition_date is None and r.files_before > 1 for r in report)
    again = maintenance.compact_tables(spark, own).collect()
    assert {r[:3] for r in again} == {r[:3] for r in report} and {r.files_before for r in again} == {1}


def test_only_dates_with_new_files_are_rewritten(spark, sf001, scratch_dir):
    own = appended(spark, sf001, scratch_dir)
    own.compact(spark, "raw_weather")
    files = {r.file: r.fetch_date for r in own.stored("raw_weather").files(spark).collect()}
    late = own.read(spark, "raw_weather").where("fetched_at < '2025-09-03'").limit(5)
    dates = {r.fetched_at.date() for r in late.collect()}
    own.append(spark.createDataFrame(late.collect(), late.schema), "raw_weather", "late")
    assert own.compact(spark, "raw_weather")
    after = {r.file for r in own.stored("raw_weather").files(spark).collect()}
    assert {date for file, date in files.items() if file not in after} == dates


def test_nothing_to_compact(spark, scratch_dir):
    assert not Warehouse(root=f"{scratch_dir}/none").compact(spark, "raw_weather")
    assert generations.read_manifest(spark, f"{scratch_dir}/none") == (0, {})
