"""Streams against batch, across a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus import jobs
from stratus.functions.timefns import event_time
from stratus.operators import rollup
from stratus.plans import stages
from stratus.sources.tables import Warehouse, read_declared
from stratus.streaming import pipeline as streams

NOW = {"availableNow": True}


def _split(df, folder):
    """Write a table in two arrivals; the second holds rows from all over the
    time range, so many of them are late."""
    first = df.where(F.pmod(F.xxhash64("id"), F.lit(3)) != 0)
    second = df.where(F.pmod(F.xxhash64("id"), F.lit(3)) == 0)
    first.write.mode("overwrite").parquet(f"{folder}/part1")
    second.write.mode("overwrite").parquet(f"{folder}/part2")


def _run_twice(spark, folder, table, start):
    """Run a stream over the first arrival, stop, add the second, resume."""
    src = f"{folder}/in"
    spark.read.parquet(f"{folder}/part1").write.mode("overwrite").parquet(f"{src}/a")
    query = start(streams.table_stream(spark, f"{src}/*", table))
    query.awaitTermination()
    spark.read.parquet(f"{folder}/part2").write.mode("overwrite").parquet(f"{src}/b")
    query = start(streams.table_stream(spark, f"{src}/*", table))
    query.awaitTermination()


@pytest.fixture()
def clean(spark, sf001):
    return read_declared(spark, f"{sf001}/clean_weather.parquet", "clean_weather")


def _rows(df, key):
    return sorted((tuple(r[k] for k in key), round(r["v"], 9)) for r in df.collect())


def test_hourly_stream_equals_batch_after_restart(spark, clean, scratch_dir):
    _split(clean, scratch_dir)
    out, ck = f"{scratch_dir}/hourly", f"{scratch_dir}/ck"
    _run_twice(spark, scratch_dir, "clean_weather",
               lambda s: streams.start_hourly_mean(s, out, ck, trigger=NOW))
    got = streams.read_hourly_mean(spark, out).withColumnRenamed("hourly_avg", "v")
    want = rollup.hourly_mean(clean).withColumnRenamed("hourly_avg", "v")
    assert _rows(got, ("location", "hour")) == _rows(want, ("location", "hour"))


def test_rolling_stream_equals_batch_after_restart(spark, clean, scratch_dir):
    _split(clean, scratch_dir)
    out, ck = f"{scratch_dir}/rolling", f"{scratch_dir}/ck"
    _run_twice(spark, scratch_dir, "clean_weather",
               lambda s: streams.start_rolling_mean(s, out, ck, trigger=NOW))
    before_flush = streams.read_rolling_mean(spark, out)
    streams.flush_rolling_mean(spark, out)
    got = streams.read_rolling_mean(spark, out).withColumnRenamed("avg_temp_f", "v")
    want = rollup.rolling_history(clean).withColumnRenamed("avg_temp_f", "v")
    assert _rows(got, ("location", "window_end")) == _rows(want, ("location", "window_end"))
    # Windows emitted before the flush were closed ones only.
    latest = clean.select(F.max(event_time("last_updated"))).first()[0]
    assert before_flush.where(F.col("window_end") > F.lit(latest)).count() == 0
    assert before_flush.count() > 0


def _folders(spark, log):
    """Folders that readers open, per day."""
    files = log.files(spark).withColumn("folder", F.regexp_replace("file", "/[^/]*$", ""))
    return {r[0]: r.n for r in files.groupBy(log.date_column).agg(F.count_distinct("folder").alias("n")).collect()}


def test_compacted_streams_go_on_after_a_restart(spark, clean, scratch_dir):
    """Every batch merges the ones before it; stopped and resumed each time."""
    src, out, ck = (f"{scratch_dir}/{name}" for name in ("in", "rolling", "ck"))
    parts = 4
    for i in range(parts):
        clean.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == i).write.parquet(f"{src}/{i}")
        streams.start_rolling_mean(streams.table_stream(spark, f"{src}/*", "clean_weather"), out, ck, trigger=NOW, compact_every=1).awaitTermination()
    assert set(_folders(spark, streams.hour_log(out)).values()) <= {1, 2}
    last = streams.hour_log(out).read(spark).agg(F.max("batch")).first()[0]
    assert streams.compact_log(spark, streams.hour_log(out), last, "location", "hour")
    assert set(_folders(spark, streams.hour_log(out)).values()) == {1}
    assert not streams.compact_log(spark, streams.hour_log(out), last, "location", "hour")

    got = streams.read_hourly_mean(spark, out).withColumnRenamed("hourly_avg", "v")
    want = rollup.hourly_mean(clean).withColumnRenamed("hourly_avg", "v")
    assert _rows(got, ("location", "hour")) == _rows(want, ("location", "hour"))
    streams.flush_rolling_mean(spark, out)
    assert max(_folders(spark, streams.window_log(out)).values()) <= 3
    got = streams.read_rolling_mean(spark, out).withColumnRenamed("avg_temp_f", "v")
    want = rollup.rolling_history(clean).withColumnRenamed("avg_temp_f", "v")
    assert _rows(got, ("location", "window_end")) == _rows(want, ("location", "window_end"))


def test_process_stream_equals_batch_after_restart(spark, sf001, scratch_dir):
    raw = read_declared(spark, f"{sf001}/raw_weather.parquet", "raw_weather")
    _split(raw, scratch_dir)
    wh = Warehouse.over(f"{scratch_dir}/wh", sf001, tables=("clean_weather",))
    wh.create_tables(spark, ("clean_weather", "rejects"))
    _run_twice(spark, scratch_dir, "raw_weather",
               lambda s: streams.start_process(s, wh, f"{scratch_dir}/ck", trigger=NOW))
    batch_wh = Warehouse.over(f"{scratch_dir}/batch", sf001)
    want = stages.process_stage(spark, batch_wh, dt.datetime(2025, 12, 1)).rows
    cols = [c for c in want.columns if c not in ("processed_at", "observed_date")]
    got = wh.read_appended(spark, "clean_weather")
    assert got.groupBy("raw_id").count().where("count > 1").count() == 0
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    rejected = wh.read_appended(spark, "rejects").select("raw_id")
    assert rejected.join(got.select("raw_id"), "raw_id").count() == 0


def test_ingest_stream_equals_batch_after_restart(spark, sf001, scratch_dir):
    responses = read_declared(spark, f"{sf001}/fetch_responses.parquet", "fetch_responses")
    _split(responses.withColumn("id", F.concat_ws("|", "location", F.col("fetched_at").cast("string"),
                                                  F.monotonically_increasing_id().cast("string"))), scratch_dir)
    wh = Warehouse.over(f"{scratch_dir}/wh", sf001, tables=("locations", "raw_weather"))
    wh.create_tables(spark, ("raw_weather", "fetch_failures"))
    _run_twice(spark, scratch_dir, "fetch_responses",
               lambda s: streams.start_ingest(s, wh, f"{scratch_dir}/ck", trigger=NOW))
    want = stages.ingest_stage(spark, Warehouse.over(f"{scratch_dir}/batch", sf001), dt.datetime(2025, 12, 1)).rows
    cols = ["id", "location", "fetched_at", "processed_at", "payload"]
    got = wh.read_appended(spark, "raw_weather").select(*cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*cols).collect()))


def _in_several_files(spark, source, folder, *tables):
    for table in tables:
        read_declared(spark, f"{source}/{table}.parquet", table).repartition(3).write.parquet(f"{folder}/{table}.parquet")


def test_stream_jobs_read_tables_of_several_files(spark, sf001, scratch_dir):
    _in_several_files(spark, sf001, scratch_dir, "locations", "fetch_responses", "raw_weather", "clean_weather")
    for job in (jobs.stream_ingest, jobs.stream_process):
        assert job(spark, scratch_dir).count() == job(spark, sf001).count() > 0
    got, want = (_rows(job(spark, scratch_dir).withColumnRenamed("hourly_avg", "v"), ("location", "hour")) for job in (jobs.stream_hourly_mean, jobs.hourly_mean))
    assert got == want and got


def test_rolling_stream_job_reads_a_table_of_several_files(spark, sf001, scratch_dir):
    _in_several_files(spark, sf001, scratch_dir, "clean_weather")
    got, want = (_rows(job(spark, scratch_dir).withColumnRenamed("avg_temp_f", "v"), ("location", "window_end")) for job in (jobs.stream_rolling_mean, jobs.rolling_history))
    assert got == want and got


def test_rolling_stream_job_on_an_empty_table(spark, sf001, scratch_dir):
    read_declared(spark, f"{sf001}/clean_weather.parquet", "clean_weather").limit(0).write.parquet(f"{scratch_dir}/clean_weather.parquet")
    assert jobs.stream_rolling_mean(spark, scratch_dir).count() == 0
