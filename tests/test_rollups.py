"""Rollups on hand-computed cases and against brute-force recomputation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from stratus.operators import rollup

AS_OF = dt.datetime(2026, 4, 19)

# (location, day in April 2026, time, temp_f): each location shows one rule.
READINGS = [
    ("A", 18, "10:00", 60), ("A", 18, "10:15", 70), ("A", 18, "10:45", 80), ("A", 18, "11:00", 90),
    ("B", 15, "23:59", 0), ("B", 16, "00:00", 50),
    ("C", 18, "12:00", 40), ("C", 19, "00:00", 60), ("C", 19, "05:00", 80),
    ("D", 10, "12:00", 99),
    ("E", 18, "10:00", 60), ("E", 18, "10:00", 60), ("E", 18, "10:30", 90),
    ("F", 16, "00:15", 10), ("F", 16, "00:45", 30), ("F", 17, "00:00", 50),
    ("G", 15, "21:00", 20), ("G", 18, "12:00", 80),
]
PROCESSED = dt.datetime(2026, 4, 19, 0, 0, tzinfo=dt.timezone.utc)


def clean_frame(spark, readings, processed=PROCESSED):
    rows = []
    for i, (loc, day, clock, temp) in enumerate(readings):
        rows.append((f"id{i}", f"raw{i}", loc, f"2026-04-{day:02d} {clock}", float(temp),
                     processed if not callable(processed) else processed(i)))
    return spark.createDataFrame(rows, "id string, raw_id string, location string, last_updated string, "
                                       "temp_f double, processed_at timestamp")


def means(df) -> dict:
    return {r.location: round(r.avg_temp_f, 9) for r in df.collect()}


def test_three_day_mean_hand_cases(spark):
    got = means(rollup.three_day_mean(clean_frame(spark, READINGS), AS_OF))
    assert got == {"A": 80, "B": 50, "C": 60, "E": 70, "F": 35, "G": 80}


def test_bounded_and_shifted_run_times(spark):
    clean = clean_frame(spark, READINGS)
    assert means(rollup.three_day_mean(clean, AS_OF, bounded=True))["C"] == 40
    assert means(rollup.three_day_mean(clean, dt.datetime(2026, 4, 19, 0, 30)))["F"] == 40


def test_source_zone_conversion(spark):
    got = means(rollup.three_day_mean(clean_frame(spark, READINGS), AS_OF, source_tz="America/New_York"))
    assert got["G"] == 50 and got["B"] == 25


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_three_day_mean_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = means(rollup.three_day_mean(clean_frame(spark, READINGS), AS_OF))
        assert got == {"A": 80, "B": 50, "C": 60, "E": 70, "F": 35, "G": 80}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_duplicating_an_hour_changes_nothing(spark):
    doubled = READINGS + [r for r in READINGS if r[0] == "A" and r[2].startswith("10:")]
    assert means(rollup.three_day_mean(clean_frame(spark, doubled), AS_OF))["A"] == 80


def _brute_windows(readings, known=None):
    """Every midnight end: mean over hours in [end - 3 days, end) of hourly means."""
    out = {}
    days = sorted({dt.datetime(2026, 4, r[1]) for r in readings})
    ends = [days[0] + dt.timedelta(days=k) for k in range((days[-1] - days[0]).days + 4)]
    for end in ends:
        per_hour = defaultdict(list)
        for i, (loc, day, clock, temp) in enumerate(readings):
            t = dt.datetime(2026, 4, day, int(clock[:2]), int(clock[3:]))
            if end - dt.timedelta(days=3) <= t < end and (known is None or known(i) <= end):
                per_hour[(loc, t.replace(minute=0))].append(temp)
        per_loc = defaultdict(list)
        for (loc, _), temps in per_hour.items():
            per_loc[loc].append(sum(temps) / len(temps))
        for loc, hourly in per_loc.items():
            out[(loc, end)] = round(sum(hourly) / len(hourly), 9)
    return out


def test_rolling_history_matches_brute_force(spark):
    got = {(r.location, r.window_end): round(r.avg_temp_f, 9)
           for r in rollup.rolling_history(clean_frame(spark, READINGS)).collect()}
    assert got == _brute_windows(READINGS)
    rows = rollup.rolling_history(clean_frame(spark, READINGS)).collect()
    assert all(r.window_end - r.window_start == dt.timedelta(days=3) for r in rows)


def test_rolling_history_as_known_matches_brute_force(spark):
    def processed(i):
        loc, day, clock, _ = READINGS[i]
        return dt.datetime(2026, 4, day, int(clock[:2]), int(clock[3:])) + dt.timedelta(hours=7 * (i % 4))

    clean = clean_frame(spark, READINGS, processed=lambda i: processed(i).replace(tzinfo=dt.timezone.utc))
    got = {(r.location, r.window_end): round(r.avg_temp_f, 9)
           for r in rollup.rolling_history_as_known(clean).collect()}
    assert got == _brute_windows(READINGS, known=processed)


def test_backfill_matches_brute_force(spark):
    def processed(i):
        loc, day, clock, _ = READINGS[i]
        return dt.datetime(2026, 4, day, int(clock[:2]), int(clock[3:])) + dt.timedelta(hours=5 * (i % 3))

    clean = clean_frame(spark, READINGS, processed=lambda i: processed(i).replace(tzinfo=dt.timezone.utc))
    first, last = dt.datetime(2026, 4, 12), dt.datetime(2026, 4, 21)
    got = {(r.location, r.window_end): round(r.avg_temp_f, 9)
           for r in rollup.backfill_means(clean, first, last).collect()}
    want = {}
    d = first
    while d <= last:
        per_hour = defaultdict(list)
        for i, (loc, day, clock, temp) in enumerate(READINGS):
            t = dt.datetime(2026, 4, day, int(clock[:2]), int(clock[3:]))
            if t >= d - dt.timedelta(days=3) and processed(i) <= d:
                per_hour[(loc, t.replace(minute=0))].append(temp)
        per_loc = defaultdict(list)
        for (loc, _), temps in per_hour.items():
            per_loc[loc].append(sum(temps) / len(temps))
        for loc, hourly in per_loc.items():
            want[(loc, d)] = round(sum(hourly) / len(hourly), 9)
        d += dt.timedelta(days=1)
    assert got == want


def test_snapshot_drift_handles_fractional_window_ends(spark):
    clean = clean_frame(spark, [("A", 16, "00:00", 10), ("A", 16, "00:30", 30), ("A", 17, "05:00", 50),
                                ("B", 1, "00:00", 5)])
    utc = dt.timezone.utc
    snaps = spark.createDataFrame([
        ("s1", "A", dt.datetime(2026, 4, 19, tzinfo=utc), 1.0),
        ("s2", "A", dt.datetime(2026, 4, 19, 0, 0, 0, 500000, tzinfo=utc), 2.0),
        ("s3", "A", dt.datetime(2026, 4, 19, 0, 45, tzinfo=utc), 3.0),
        ("s4", "B", dt.datetime(2026, 4, 19, tzinfo=utc), 4.0),
    ], "id string, location string, window_end timestamp, avg_temp_f double")
    got = {r.id: (r.recomputed, r.drift) for r in rollup.snapshot_drift(snaps, clean).collect()}
    assert got["s1"] == (35.0, 34.0)     # hours 00 (10, 30) and 05 (50)
    assert got["s2"] == (40.0, 38.0)     # the 00:00 reading is before the cutoff
    assert got["s3"] == (50.0, 47.0)     # only the 05:00 hour remains
    assert got["s4"] == (None, None)
