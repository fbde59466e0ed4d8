"""Column functions: event-time parsing, zone handling, ids and text."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from stratus.functions.ids import natural_id, raw_id, snapshot_id
from stratus.functions.text import key_text, location_code, redact_key_params
from stratus.functions.timefns import (
    event_time, format_micros, hour_floor, instant_to_utc_wall, local_to_utc, ntz_micros, utc_wall_to_instant,
)

EVENT_TIMES = [
    ("2025-10-07 7:45", dt.datetime(2025, 10, 7, 7, 45)),
    ("2025-10-18 14:45:00", dt.datetime(2025, 10, 18, 14, 45)),
    ("2025-10-18 14:45:59", dt.datetime(2025, 10, 18, 14, 45, 59)),
    ("2024-02-29 10:00", dt.datetime(2024, 2, 29, 10, 0)),
    ("2025-10-18 0:05", dt.datetime(2025, 10, 18, 0, 5)),
    ("2025-02-29 10:00", None),
    ("2025-10-18 24:00", None),
    ("2025-10-18 14:60", None),
    ("2025-10-18 14:45:60", None),
    ("2025-13-01 1:00", None),
    ("2025-10-18 014:45", None),
    ("18/10/2025 14:15", None),
    ("Nov 04 2025 12:45", None),
    ("", None),
    (" 2025-10-18 14:45", None),
    ("2025-10-18 14:45 ", None),
    ("2025-10-18 14:45\n", None),
    ("2025-10-18 14:45:00.5", None),
    ("2025-10-18T14:45", None),
    ("not a time", None),
    (None, None),
]


def test_event_time_accepts_only_valid_provider_times(spark):
    df = spark.createDataFrame([(t,) for t, _ in EVENT_TIMES], "s string")
    got = [r.t for r in df.select(event_time("s").alias("t")).collect()]
    assert got == [want for _, want in EVENT_TIMES]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata", "Australia/Lord_Howe"])
def test_hour_floor_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2025-03-09 02:30", "2025-11-02 01:59:59", "2025-10-05 02:15", "2025-12-31 23:00"]
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        rows = df.select(format_micros(hour_floor(event_time("s"))).alias("h")).collect()
        assert [r.h for r in rows] == [
            "2025-03-09 02:00:00.000000", "2025-11-02 01:00:00.000000",
            "2025-10-05 02:00:00.000000", "2025-12-31 23:00:00.000000",
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_to_utc_handles_clock_changes(spark):
    df = spark.createDataFrame(
        [("2025-11-02 01:30",), ("2025-03-09 02:30",), ("2025-07-01 12:00",), ("2025-01-15 12:00",)], "s string")
    got = [format_r.u for format_r in df.select(
        format_micros(local_to_utc(event_time("s"), "America/New_York")).alias("u")).collect()]
    # The repeated autumn hour takes the earlier instant (EDT); the skipped
    # spring time keeps the offset before the change (EST).
    assert got == ["2025-11-02 05:30:00.000000", "2025-03-09 07:30:00.000000",
                   "2025-07-01 16:00:00.000000", "2025-01-15 17:00:00.000000"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_micros_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2025-03-09 02:30:00.123456", "2025-03-30 02:30:00", "2025-11-02 01:30:00", "1969-12-31 23:59:59.5"]
        df = spark.createDataFrame([(t,) for t in texts], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
        got = [r.m for r in df.select(ntz_micros("t").alias("m")).collect()]
        epoch = dt.datetime(1970, 1, 1)
        assert got == [(dt.datetime.fromisoformat(t) - epoch) // dt.timedelta(microseconds=1) for t in texts]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_instant_wall_round_trip(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        when = dt.datetime(2025, 11, 2, 5, 30, 1, 123456, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(when,)], "t timestamp")
        row = df.select(
            format_micros(instant_to_utc_wall("t")).alias("wall"),
            (utc_wall_to_instant(instant_to_utc_wall("t")) == F.col("t")).alias("same"),
        ).first()
        assert row.wall == "2025-11-02 05:30:01.123456"
        assert row.same
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _uuid_of(text: str) -> str:
    h = hashlib.md5(text.encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def test_ids_are_md5_of_tag_and_natural_key(spark):
    fetched = dt.datetime(2025, 9, 1, 0, 0, 25, 241625)
    end = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("32652", fetched, end)], "location string, fetched_at timestamp_ntz, e timestamp")
    row = df.select(
        raw_id("location", "fetched_at").alias("raw"),
        snapshot_id("location", "e").alias("snap"),
        natural_id("clean", F.lit("abc")).alias("clean"),
    ).first()
    assert row.raw == _uuid_of("raw:32652:2025-09-01 00:00:25.241625")
    assert row.snap == _uuid_of("agg:32652:2025-12-01 00:00:00.000000")
    assert row.clean == _uuid_of("clean:abc")


def test_redact_masks_every_key_parameter(spark):
    # Made-up error texts and credentials for the test.
    cases = [
        ("Client error for url 'https://h/v1/current.json?key=abc123&q=1&aqi=no'",
         "Client error for url 'https://h/v1/current.json?key=***&q=1&aqi=no'"),
        ("url=https://h/x?q=1&key=SECRET", "url=https://h/x?q=1&key=***"),
        ('bad "key=zz" and key=yy next', 'bad "key=***" and key=*** next'),
        ("ConnectError: name resolution", "ConnectError: name resolution"),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "e string")
    assert [r.e for r in df.select(redact_key_params("e").alias("e")).collect()] == [w for _, w in cases]


def test_location_code_and_text(spark):
    cases = [("29001", 29001, "29001"), ("7299", 7299, "7299"), ("07299", 7299, "7299"), ("29 001", None, None),
             ("-5", None, None), ("", None, None), ("99999999999999999999", None, None), ("2900a", None, None)]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "location string")
    rows = df.select(location_code("location").alias("c")).select("c", key_text(F.col("c")).alias("t")).collect()
    assert [(r.c, r.t) for r in rows] == [(c, t) for _, c, t in cases]
