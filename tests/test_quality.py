"""Checks and repairs on small tables with injected faults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import incremental, quality

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 10, 1, 12, 0)
RAW_DDL = "id string, location string, fetched_at timestamp_ntz, processed_at timestamp, payload string"


@pytest.fixture()
def raw(spark):
    rows = [
        ("r1", "100", T0, None, "{}"),
        ("r1", "100", T0, None, "{}"),                                  # stored twice
        ("r2", "100", T0, dt.datetime(2025, 10, 1, 13, tzinfo=UTC), "{}"),  # marked, no clean row
        ("r3", "200", T0, None, "{}"),                                  # cleaned, unmarked
        ("r4", "200", T0, None, "{}"),                                  # same natural key as r3
        ("r5", "999", T0 + dt.timedelta(hours=1), None, "{}"),          # unknown location
        (None, "100", T0, None, "{}"),                                  # null id
        ("r6", "100", T0, dt.datetime(2025, 10, 1, 14, tzinfo=UTC), "b"),  # copies that differ
        ("r6", "100", T0, None, "a"),
    ]
    return spark.createDataFrame(rows, RAW_DDL)


@pytest.fixture()
def clean(spark):
    rows = [
        ("c1", "r3", "200", dt.datetime(2025, 10, 1, 15, tzinfo=UTC)),
        ("c2", "r3", "200", dt.datetime(2025, 10, 1, 14, tzinfo=UTC)),  # written twice, this one first
        ("c0", "r3", "200", dt.datetime(2025, 10, 1, 14, tzinfo=UTC)),  # tie, smaller id
        ("c3", "gone", "100", dt.datetime(2025, 10, 1, 14, tzinfo=UTC)),  # orphan
    ]
    return spark.createDataFrame(rows, "id string, raw_id string, location string, processed_at timestamp")


def test_duplicate_key_check(spark, raw, clean):
    got = {(r.table_name, r.id): r.copies for r in quality.duplicate_key_check(
        {"raw_weather": raw, "clean_weather": clean}).collect()}
    assert got == {("raw_weather", "r1"): 2, ("raw_weather", "r6"): 2, ("raw_weather", None): 1}


def test_orphans_and_lookup(raw, clean):
    assert [r.id for r in quality.orphan_check(clean, raw).collect()] == ["c3"]
    got = {r.raw_id: r.matches for r in quality.lookup_by_id(clean, raw).collect()}
    assert got == {"r3": 1, "gone": 0}


def test_marker_consistency(raw, clean):
    got = {r.id: (r.issue, r.clean_rows) for r in quality.marker_consistency_check(raw, clean).collect()}
    assert got == {"r2": ("no_clean_row", 0), "r3": ("unmarked", 3), "r6": ("no_clean_row", 0)}


def test_natural_keys_and_unknown_locations(spark, raw):
    keys = {(r.location, r.ids) for r in quality.natural_key_check(raw).collect()}
    assert keys == {("100", 4), ("200", 2)}
    locations = spark.createDataFrame([("100",), ("200",), ("100",)], "location string")
    got = [(r.location, r.rows) for r in quality.unknown_location_check(raw, locations).collect()]
    assert got == [("999", 1)]


def test_repairs_are_deterministic_and_stable(raw, clean):
    repaired = incremental.raw_duplicate_repair(raw)
    picked = {r.id: r.payload for r in repaired.collect()}
    assert picked["r6"] == "b"                       # the marked copy wins
    assert incremental.raw_duplicate_repair(repaired).exceptAll(repaired).count() == 0
    first = {r.raw_id: r.id for r in incremental.clean_duplicate_repair(clean).collect()}
    assert first == {"r3": "c0", "gone": "c3"}


def test_mark_processed_prefers_own_marker(raw, clean):
    got = {r.id: r.processed_at for r in incremental.mark_processed(raw, clean).collect()}
    assert got["r3"] == dt.datetime(2025, 10, 1, 14)
    assert got["r2"] == dt.datetime(2025, 10, 1, 13)
    assert got["r1"] is None


def test_pending_rows_excludes_cleaned_and_marked(raw, clean):
    got = sorted(r.id for r in incremental.pending_rows(raw, clean).collect() if r.id)
    assert got == ["r1", "r4", "r5"]


def test_latest_snapshot_tie_breaks(spark):
    e = dt.datetime(2025, 11, 1, tzinfo=UTC)
    rows = [("b", "L", e - dt.timedelta(days=3), e, 1.0, e),
            ("a", "L", e - dt.timedelta(days=3), e, 2.0, e),
            ("c", "L", e - dt.timedelta(days=4), e - dt.timedelta(days=1), 3.0, e + dt.timedelta(days=1))]
    snaps = spark.createDataFrame(rows, "id string, location string, window_start timestamp, "
                                        "window_end timestamp, avg_temp_f double, aggregated_at timestamp")
    assert [r.id for r in quality.latest_snapshot(snaps).collect()] == ["a"]
    repeats = quality.snapshot_repeat_check(snaps).collect()
    assert [(r.snapshots, r.min_avg_temp_f, r.max_avg_temp_f) for r in repeats] == [(2, 1.0, 2.0)]


def test_lineage_audit_names_changed_fields(spark):
    # A made-up payload and a clean row that drifted from it.
    payload = ('{"current": {"last_updated": "2025-10-01 8:00", "temp_c": 20.0, "temp_f": 68.0, '
               '"condition": {"text": "Mist"}, "wind_mph": 1, "wind_kph": 1.6, "humidity": 50, '
               '"feelslike_c": 20, "feelslike_f": 68, "windchill_c": 20, "windchill_f": 68, "heatindex_c": 20, '
               '"heatindex_f": 68, "dewpoint_c": 10, "dewpoint_f": 50, "uv": 0, "gust_mph": 2, "gust_kph": 3.2}}')
    raw = spark.createDataFrame([("r1", "100", T0, None, payload)], RAW_DDL)
    from stratus.operators.processing import clean_rows, validate
    clean = clean_rows(validate(raw), dt.datetime(2025, 10, 2)).drop("observed_at")
    assert quality.lineage_audit(clean, raw).count() == 0
    drifted = clean.withColumn("temp_f", F.lit(70.0)).withColumn("condition", F.lit("mist"))
    got = {(r.column, r.clean_value, r.raw_value) for r in quality.lineage_audit(drifted, raw).collect()}
    assert got == {("temp_f", "70.0", "68.0"), ("condition", "mist", "Mist")}
