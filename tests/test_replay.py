"""The replayed schedule against a plain loop over all its runs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from stratus import jobs
from stratus.plans import stages
from stratus.sources.tables import Warehouse
from tests import payload_rules
from tests.compare import duckdb_result

START, END = dt.datetime(2025, 9, 1), dt.datetime(2025, 12, 1)
HOUR = dt.timedelta(hours=1)


def read_time(text):
    day, clock = text.split(" ")
    return dt.datetime.fromisoformat(day) + sum((int(n) * HOUR / 60**i for i, n in enumerate(clock.split(":"))), dt.timedelta())


def snapshots_run_by_run(data_dir):
    """(location, midnight) -> mean, from one processing run after another."""
    waiting = duckdb_result(data_dir, """
        SELECT location, fetched_at, min(payload) AS payload FROM fetch_responses
        WHERE status BETWEEN 200 AND 299 AND location IN (SELECT location FROM locations) GROUP BY ALL""")
    waiting = sorted(waiting.itertuples(index=False), key=lambda r: r.fetched_at, reverse=True)
    cleaned, found = [], {}
    run, midnight = START + dt.timedelta(minutes=70), START + 24 * HOUR
    while midnight <= END:
        if run <= midnight:
            while waiting and waiting[-1].fetched_at <= run:
                row = waiting.pop()
                if not payload_rules.errors(row.payload):
                    fields = payload_rules.fields(row.payload)
                    cleaned.append((row.location, read_time(fields["last_updated"]), fields["temp_f"]))
            run += dt.timedelta(minutes=70)
            continue
        hours = defaultdict(list)
        for location, at, temp in cleaned:
            if at >= midnight - 72 * HOUR:
                hours[location, at.replace(minute=0, second=0)].append(temp)
        means = defaultdict(list)
        for (location, _), temps in hours.items():
            means[location].append(sum(temps) / len(temps))
        found |= {(location, midnight): sum(m) / len(m) for location, m in means.items()}
        midnight += 24 * HOUR
    return found


def test_replay_equals_running_the_schedule(spark, table_dirs):
    for data_dir in table_dirs:
        want = snapshots_run_by_run(data_dir)
        got = jobs.schedule_replay(spark, data_dir).collect()
        assert len(got) == len(want) > 0
        for row in got:
            assert row.avg_temp_f == pytest.approx(want[row.location, row.window_end])
            assert row.window_start == row.window_end - 72 * HOUR and row.aggregated_at == row.window_end


def test_replay_stamps_each_row_with_its_run(spark, scratch_dir):
    """Made-up answers without a usable body, so that all are rejected."""
    wh = Warehouse(root=scratch_dir, seeds={"locations": [f"{scratch_dir}/keys"], "fetch_responses": [f"{scratch_dir}/answers"]})
    spark.createDataFrame([("1",)], "location string").write.parquet(f"{scratch_dir}/keys")
    minutes = {0: 70, 70: 70, 71: 140, 1400: 1400, 1401: None}
    rows = [("1", START + dt.timedelta(minutes=m), 200, f"body {m}", None) for m in minutes]
    rows.append(("1", START + dt.timedelta(minutes=5), 500, None, "made-up failure"))
    spark.createDataFrame(rows, "location string, fetched_at timestamp_ntz, status int, payload string, error string").write.parquet(f"{scratch_dir}/answers")
    stages.replay_schedule(spark, wh, START, START + 24 * HOUR)
    got = {r.payload: r.rejected_at for r in wh.read(spark, "rejects").collect()}
    assert got == {f"body {m}": START + dt.timedelta(minutes=run) for m, run in minutes.items() if run}
    assert wh.read(spark, "raw_weather").count() == 5 and wh.read(spark, "fetch_failures").count() == 1
    assert wh.read(spark, "weather_3day_agg").count() == 0
