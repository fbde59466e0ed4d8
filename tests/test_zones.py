"""Zone conversion against Python's zoneinfo on every stored clean row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

from stratus import jobs
from tests import payload_rules as ref

UTC = dt.timezone.utc
ZONE = "America/New_York"


def _event_time(text):
    if text is None or not ref.event_time_ok(text):
        return None
    date, clock = text.split(" ")
    parts = [int(x) for x in clock.split(":")] + [0]
    y, m, d = (int(x) for x in date.split("-"))
    return dt.datetime(y, m, d, parts[0], parts[1], parts[2])


def _to_utc(local: dt.datetime) -> dt.datetime:
    # fold=0: the earlier instant of a repeated hour, and the offset in force
    # before the change for a skipped time.
    return local.replace(tzinfo=ZoneInfo(ZONE), fold=0).astimezone(UTC).replace(tzinfo=None)


def test_zone_coercion_matches_zoneinfo(spark, table_dirs):
    for data_dir in table_dirs:
        clean = spark.read.parquet(f"{data_dir}/clean_weather.parquet").select("id", "last_updated").collect()
        got = {r.id: (r.observed_at, r.observed_utc) for r in jobs.zone_coercion(spark, data_dir).collect()}
        for row in clean:
            local = _event_time(row.last_updated)
            assert got[row.id] == (local, _to_utc(local) if local else None), row


def test_zone_edges(spark):
    rows = [("a", "2025-11-02 01:30"), ("b", "2025-11-02 1:59:59"), ("c", "2025-03-09 2:30"),
            ("d", "2025-03-09 03:00"), ("e", "2025-11-02 02:00")]
    df = spark.createDataFrame(rows, "id string, last_updated string")
    from stratus.functions.timefns import event_time, local_to_utc
    got = {r.id: r.u for r in df.select("id", local_to_utc(event_time("last_updated"), ZONE).alias("u")).collect()}
    assert got == {k: _to_utc(_event_time(v)) for k, v in rows}


def test_local_zone_mean_matches_brute_force(spark, table_dirs):
    cutoff = jobs.AS_OF - dt.timedelta(days=3)
    for data_dir in table_dirs:
        rows = spark.read.parquet(f"{data_dir}/clean_weather.parquet").select(
            "location", "last_updated", "temp_f").collect()
        per_hour = defaultdict(list)
        for r in rows:
            local = _event_time(r.last_updated)
            if local is None:
                continue
            utc = _to_utc(local)
            if utc >= cutoff:
                per_hour[(r.location, utc.replace(minute=0, second=0))].append(r.temp_f)
        per_loc = defaultdict(list)
        for (loc, _), temps in per_hour.items():
            per_loc[loc].append(sum(temps) / len(temps))
        want = {loc: round(sum(v) / len(v), 9) for loc, v in per_loc.items()}
        got = {r.location: round(r.avg_temp_f, 9) for r in jobs.three_day_mean_local_zone(spark, data_dir).collect()}
        assert got == want
