"""The processing jobs against the plain-Python payload rules, on every
pending row of the supplied tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter

import pytest

from stratus import jobs
from stratus.schemas import TABLE_SCHEMAS
from tests import payload_rules as ref
from tests.compare import SQL_DIR, duckdb_result
from tests.test_payloads import CASES


def _uuid(text: str) -> str:
    h = hashlib.md5(text.encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


@pytest.fixture(scope="module")
def expected(table_dirs):
    out = {}
    for data_dir in table_dirs:
        pending = duckdb_result(data_dir, (SQL_DIR / "pending_rows.sql").read_text())
        rows = {r.id: r for r in pending.itertuples(index=False)}
        out[data_dir] = {rid: (r, ref.errors(r.payload)) for rid, r in rows.items()}
    return out


def test_process_stage_cleans_exactly_the_valid_pending_rows(spark, table_dirs, expected):
    for data_dir in table_dirs:
        got = {r.raw_id: r for r in jobs.process_stage(spark, data_dir).collect()}
        valid = {rid: r for rid, (r, errs) in expected[data_dir].items() if not errs}
        assert set(got) == set(valid)
        for rid, row in got.items():
            fields = ref.fields(valid[rid].payload)
            assert row.id == _uuid(f"clean:{rid}")
            assert row.processed_at == jobs.AS_OF
            assert row.location == valid[rid].location
            assert all(getattr(row, k) == fields[k] for k in ref.FIELDS), rid
            assert row.observed_at is not None


def test_reject_rows_name_every_failing_field(spark, table_dirs, expected):
    for data_dir in table_dirs:
        got = {r.raw_id: list(r.errors) for r in jobs.reject_rows(spark, data_dir).collect()}
        want = {rid: errs for rid, (_, errs) in expected[data_dir].items() if errs}
        assert got == want and got


def test_reject_reason_summary_counts_each_reason(spark, table_dirs, expected):
    for data_dir in table_dirs:
        want = Counter()
        for r, errs in expected[data_dir].values():
            for reason in errs:
                want[(r.location, reason)] += 1
        got = {(r.location, r.reason): r.rejected for r in jobs.reject_reason_summary(spark, data_dir).collect()}
        assert got == dict(want)


def test_reject_reasons_come_from_one_parse_per_pending_row(spark, scratch_dir):
    # Made-up rows: copies, a copy with a marker, nulls and bodies that fail.
    at = dt.datetime(2026, 4, 18, 12)
    raw = [("copied", "1", at, None, CASES["missing_temp_f"])] * 2
    raw += [("marked", "1", at, None, CASES["not_json"]), ("marked", "1", at, at, CASES["not_json"])]
    raw += [("nowhere", None, at, None, CASES["null_temp_c"]), ("no body", "1", at, None, None), (None, "1", at, None, CASES["not_json"])]
    raw += [("good", "1", at, None, CASES["good"])]
    for table, rows in {"raw_weather": raw, "clean_weather": []}.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[table]).write.parquet(f"{scratch_dir}/{table}.parquet")
    summary = jobs.reject_reason_summary(spark, scratch_dir)
    assert sorted(map(tuple, summary.collect()), key=str) == [("1", "payload", 1), ("1", "temp_f", 1), (None, "temp_c", 1)]
    assert "from_json" not in summary._jdf.queryExecution().optimizedPlan().toString()


def test_lineage_audit_matches_field_comparison(spark, table_dirs):
    for data_dir in table_dirs:
        raw = {r.id: r for r in spark.read.parquet(f"{data_dir}/raw_weather.parquet").collect()}
        clean = spark.read.parquet(f"{data_dir}/clean_weather.parquet").collect()
        want = set()
        for c in clean:
            r = raw.get(c.raw_id)
            if r is None:
                continue
            fields = ref.fields(r.payload)
            if c.location != r.location:
                want.add((c.id, "location"))
            if c.fetched_at != r.fetched_at:
                want.add((c.id, "fetched_at"))
            for k in ref.FIELDS:
                if getattr(c, k) != fields[k]:
                    want.add((c.id, k))
        got = {(r.id, r.column) for r in jobs.lineage_audit(spark, data_dir).collect()}
        assert got == want


def _hourly_means(readings, cutoff):
    """Brute-force mean of hourly means per location for event times at or
    after ``cutoff``; ``readings`` holds (location, last_updated, temp_f)."""
    from collections import defaultdict

    per_hour = defaultdict(list)
    for loc, text, temp in readings:
        if not ref.event_time_ok(text):
            continue
        date, clock = text.split(" ")
        h, m, *s = (int(x) for x in clock.split(":"))
        t = dt.datetime(*(int(x) for x in date.split("-")), h, m, s[0] if s else 0)
        if t >= cutoff:
            per_hour[(loc, t.replace(minute=0, second=0))].append(temp)
    per_loc = defaultdict(list)
    for (loc, _), temps in per_hour.items():
        per_loc[loc].append(sum(temps) / len(temps))
    return {loc: sum(v) / len(v) for loc, v in per_loc.items()}


def test_full_run_counts_rows_ingested_and_processed_in_the_run(spark, table_dirs):
    for data_dir in table_dirs:
        clean = duckdb_result(data_dir, "SELECT location, last_updated, temp_f FROM clean_weather")
        readings = list(clean.itertuples(index=False, name=None))
        new_raw = duckdb_result(data_dir, (SQL_DIR / "ingest_stage.sql").read_text())
        pending = duckdb_result(data_dir, (SQL_DIR / "pending_rows.sql").read_text())
        for rows in (new_raw, pending):
            for r in rows.itertuples(index=False):
                if not ref.errors(r.payload):
                    f = ref.fields(r.payload)
                    readings.append((r.location, f["last_updated"], f["temp_f"]))
        stored = set(duckdb_result(
            data_dir, "SELECT location FROM weather_3day_agg WHERE window_end = TIMESTAMPTZ '2025-12-01 00:00:00+00'"
        )["location"])
        want = {loc: round(v, 9) for loc, v in _hourly_means(readings, dt.datetime(2025, 11, 28)).items()
                if loc not in stored}
        got = {r.location: round(r.avg_temp_f, 9) for r in jobs.full_run(spark, data_dir).collect()}
        assert got == want
