"""Runs that stop at bad payloads, earlier results with other times, streams
without event times, and whole UTC days in a session with clock changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import quality, rollup
from stratus.plans import stages
from stratus.schemas import TABLE_SCHEMAS
from stratus.sources.tables import Warehouse
from stratus.streaming import pipeline as streams
from tests.test_payloads import CASES

AS_OF = dt.datetime(2026, 4, 19)
FETCHED = dt.datetime(2026, 4, 18, 12)


def warehouse(spark, folder, bodies):
    rows = [(key, "1000", FETCHED, None, body) for key, body in bodies.items()]
    spark.createDataFrame(rows, TABLE_SCHEMAS["raw_weather"]).write.parquet(f"{folder}/raw_weather.parquet")
    wh = Warehouse.over(f"{folder}/wh", folder, tables=("raw_weather",))
    wh.create_tables(spark, ("clean_weather", "rejects"))
    return wh


def test_strict_run_stops_and_writes_nothing(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir, {"a": CASES["good"], "b": CASES["missing_temp_f"]})
    with pytest.raises(stages.BadPayload, match="b.*temp_f"):
        stages.process_stage(spark, wh, AS_OF, on_error="fail")
    assert wh.read_appended(spark, "clean_weather").count() == wh.read_appended(spark, "rejects").count() == 0
    assert stages.process_stage(spark, wh, AS_OF).rows.count() == 1


def test_earlier_results_count_whatever_their_times(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir, {"a": CASES["good"], "b": CASES["not_json"]})
    stages.process_stage(spark, wh, dt.datetime(2020, 1, 1))  # stamped before the fetch
    clean = wh.read_appended(spark, "clean_weather").withColumn("fetched_at", F.lit(dt.datetime(2020, 1, 1)).cast("timestamp_ntz"))
    other = Warehouse.over(f"{scratch_dir}/other", scratch_dir, tables=("raw_weather",))
    other.append(clean, "clean_weather", "earlier")
    other.append(wh.read_appended(spark, "rejects"), "rejects", "earlier")
    stream = streams.table_stream(spark, f"{scratch_dir}/raw_weather.parquet", "raw_weather")
    streams.start_process(stream, other, f"{scratch_dir}/ck", trigger={"availableNow": True}).awaitTermination()
    assert other.read_appended(spark, "clean_weather").count() == other.read_appended(spark, "rejects").count() == 1


def test_rolling_stream_survives_a_batch_without_event_times(spark, sf001, scratch_dir):
    clean = spark.read.schema(TABLE_SCHEMAS["clean_weather"]).parquet(f"{sf001}/clean_weather.parquet").limit(60)
    parts = [clean.where("pmod(hash(id), 2) = 0"), clean.withColumn("last_updated", F.lit("not a time")), clean.where("pmod(hash(id), 2) = 1")]
    clean = spark.createDataFrame(clean.collect(), TABLE_SCHEMAS["clean_weather"])
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = streams.table_stream(spark, f"{scratch_dir}/in", "clean_weather")
        streams.start_rolling_mean(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck", trigger={"availableNow": True}).awaitTermination()
    streams.flush_rolling_mean(spark, f"{scratch_dir}/out")
    key = lambda df: sorted((r.location, r.window_end, round(r.avg_temp_f, 9)) for r in df.collect())
    assert key(streams.read_rolling_mean(spark, f"{scratch_dir}/out")) == key(rollup.rolling_history(clean))


def test_windows_are_whole_utc_days_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ends = spark.sql("SELECT 'x' AS location, TIMESTAMP_NTZ '2025-11-04 00:00:00' AS window_end, 1.0D AS avg_temp_f")
        snaps = rollup.snapshots_at_ends(ends)
        assert snaps.select(F.unix_seconds("window_end") - F.unix_seconds("window_start")).first()[0] == 3 * 86400
        assert quality.snapshot_windows(snaps).first()["consistent"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
