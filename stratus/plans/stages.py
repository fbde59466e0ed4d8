"""Batch stages over a ``Warehouse``.

Each stage reads whole tables, computes its new rows declaratively, removes
rows whose deterministic id is already stored, appends under a fresh write
tag and returns exactly what it appended. Rerunning a stage, or rerunning it
after it stopped part-way through writing, therefore adds nothing twice.
One ``as_of`` per run stamps every audit column the run writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.timefns import as_utc, instant_literal, ntz_literal, ntz_micros
from stratus.operators import ingest, processing, rollup
from stratus.operators.incremental import BROADCAST_ROWS, pending_ids, pending_rows, small_or_shuffled, unmarked_ids
from stratus.sources.tables import Warehouse, new_run_tag


# Turns a DataFrame of keys into poll responses.
Poll = Callable[[DataFrame], DataFrame]


class BadPayload(ValueError):
    """A pending row that cannot become a clean row, when none may be skipped."""


@dataclass
class StageResult:
    """What a stage appended: the write tag per table and the main rows."""

    tags: dict[str, str]
    rows: DataFrame


def _tag(as_of: dt.datetime, stage: str) -> str:
    return f"{stage}-{new_run_tag(as_of)}"


def ingest_stage(spark: SparkSession, wh: Warehouse, as_of, responses: DataFrame | None = None,
                 tag: str | None = None, need_body: bool = False) -> StageResult:
    """Captured poll responses for listed keys become new raw rows; failed
    attempts are recorded per location with credentials removed. With
    ``need_body`` an answer without a body is a failure too."""
    as_of = as_utc(as_of)
    tag = tag or _tag(as_of, "ingest")
    wh.create_tables(spark, ("raw_weather", "fetch_failures"))
    responses = responses if responses is not None else wh.read(spark, "fetch_responses")
    locations = wh.read(spark, "locations")
    stored = wh.read_excluding(spark, "raw_weather", tag)
    usable = responses.where(F.col("payload").isNotNull()) if need_body else responses
    candidates, dates = ingest.raw_rows(usable, locations), fetch_dates_of(responses)
    wh.append(ingest.new_raw_rows(candidates, stored, dates), "raw_weather", tag)
    failures = ingest.unusable_attempts(responses) if need_body else ingest.failed_attempts(responses)
    known = wh.read_excluding(spark, "fetch_failures", tag)
    known = known.where(F.col("fetch_date").isin(dates)).select("location", "fetched_at")
    wh.append(failures.join(known, ["location", "fetched_at"], "left_anti"), "fetch_failures", tag)
    return StageResult({"raw_weather": tag, "fetch_failures": tag}, wh.read_run(spark, "raw_weather", tag))


def poll_stage(spark: SparkSession, wh: Warehouse, poll: Poll, as_of, tag: str | None = None) -> StageResult:
    """Ask every listed key once and store the answers as raw rows.

    ``poll`` turns the keys into responses, for example
    ``lambda keys: fetch_payloads(keys, HttpTransport(url, api_key))``. The
    responses are written out before they are used, so no key is asked twice,
    and all carry the run's clock reading as their fetch time.
    """
    as_of = as_utc(as_of)
    tag = tag or _tag(as_of, "poll")
    keys = ingest.location_source(wh.read(spark, "locations"))
    answers = wh.stage(spark, poll(keys).withColumn("fetched_at", ntz_literal(as_of)), f"{tag}/answers")
    return ingest_stage(spark, wh, as_of, responses=answers, tag=tag, need_body=True)


def raw_append(spark: SparkSession, wh: Warehouse, responses: DataFrame, as_of=None,
               tag: str | None = None) -> StageResult:
    """Store each passing response once as a raw row with a stable id."""
    as_of = as_utc(as_of or dt.datetime.now(dt.timezone.utc))
    tag = tag or _tag(as_of, "raw")
    wh.create_tables(spark, ("raw_weather",))
    stored = wh.read_excluding(spark, "raw_weather", tag)
    candidates = ingest.raw_rows(responses)
    wh.append(ingest.new_raw_rows(candidates, stored, fetch_dates_of(responses)), "raw_weather", tag)
    return StageResult({"raw_weather": tag}, wh.read_run(spark, "raw_weather", tag))


def process_stage(spark: SparkSession, wh: Warehouse, as_of, tag: str | None = None,
                  raw: DataFrame | None = None, broadcast_rows: int = BROADCAST_ROWS,
                  on_error: str = "reject", work: str | None = None) -> StageResult:
    """Clean every pending raw row, quarantine bad payloads with reasons.

    Pending means no marker and no clean row or reject refers to it, so a
    raw row ends in exactly one of clean and rejects, and a rerun, including
    one after a stopped run, adds nothing twice. ``raw`` narrows the work to
    given raw rows, such as one streaming micro-batch.

    With ``on_error="fail"`` a bad payload stops the run with ``BadPayload``
    before anything is written, and the row stays pending.

    Intermediate tables go under ``work`` (default: the tag) and are replaced
    when that name is used again, as each micro-batch of a stream does.

    The queue's ids are written out first and counted; when there are at
    most ``broadcast_rows`` of them they are broadcast, so the raw table is
    filtered in place instead of being shuffled to find a small backlog.
    """
    as_of = as_utc(as_of)
    tag = tag or _tag(as_of, "process")
    work = work or tag
    wh.create_tables(spark, ("clean_weather", "rejects"))
    raw = raw if raw is not None else wh.read(spark, "raw_weather")
    clean = wh.read_excluding(spark, "clean_weather", tag)
    rejects = wh.read_excluding(spark, "rejects", tag)
    unmarked = wh.stage(spark, unmarked_ids(raw), f"{work}/unmarked")
    ids = wh.stage(spark, pending_ids(raw, clean, rejects, small_or_shuffled(unmarked, broadcast_rows)), f"{work}/pending")
    queue = pending_rows(raw, clean, rejects, ids=small_or_shuffled(ids, broadcast_rows))
    validated = wh.stage(spark, processing.validate(queue), f"{work}/validated")
    if on_error == "fail":
        bad = validated.where(F.size("errors") > 0).select("id", "errors").first()
        if bad is not None:
            raise BadPayload(f"raw row {bad['id']} cannot be cleaned: {', '.join(bad['errors'])}")
    wh.append(processing.clean_rows(validated, as_of), "clean_weather", tag)
    wh.append(processing.reject_rows(validated, as_of), "rejects", tag)
    return StageResult({"clean_weather": tag, "rejects": tag}, wh.read_run(spark, "clean_weather", tag))


def new_snapshots(snapshots: DataFrame, stored: DataFrame, first_end=None, last_end=None) -> DataFrame:
    """Snapshots for (location, window_end) pairs not stored yet. Given the
    range of window ends, only those dates of the stored history are read."""
    if first_end is not None and "window_date" in stored.columns:
        lo, hi = as_utc(first_end).date(), as_utc(last_end or first_end).date()
        stored = stored.where(F.col("window_date").between(lo, hi))
    return snapshots.join(stored.select("location", "window_end"), ["location", "window_end"], "left_anti")


def fetch_dates_of(responses: DataFrame) -> list[dt.date]:
    """The distinct poll dates of a batch of responses: one value per
    calendar day the batch spans, used to prune stored partitions."""
    return [r[0] for r in responses.select(F.to_date("fetched_at")).distinct().collect() if r[0] is not None]


def aggregate_stage(spark: SparkSession, wh: Warehouse, as_of, tag: str | None = None,
                    lookback_days: int = rollup.LOOKBACK_DAYS) -> StageResult:
    """Daily run: each location's three-day mean of hourly means, stamped
    with the run's window and appended to the snapshot history, skipping
    locations already stored for that window end."""
    as_of = as_utc(as_of)
    tag = tag or _tag(as_of, "aggregate")
    wh.create_tables(spark, ("weather_3day_agg",))
    clean = wh.read(spark, "clean_weather", with_stored=True)
    means = rollup.three_day_mean(clean, as_of, lookback_days)
    snaps = rollup.as_snapshots(rollup.stamp_window(means, as_of, lookback_days), as_of)
    stored = wh.read_excluding(spark, "weather_3day_agg", tag)
    wh.append(new_snapshots(snaps, stored, as_of), "weather_3day_agg", tag)
    return StageResult({"weather_3day_agg": tag}, wh.read_run(spark, "weather_3day_agg", tag))


def snapshot_backfill(spark: SparkSession, wh: Warehouse, first_end, last_end, tag: str | None = None,
                      lookback_days: int = rollup.LOOKBACK_DAYS) -> StageResult:
    """Store what the daily run would have stored at each past midnight,
    seeing only rows cleaned by then. A rerun appends nothing."""
    tag = tag or _tag(as_utc(last_end), "backfill")
    wh.create_tables(spark, ("weather_3day_agg",))
    clean = wh.read(spark, "clean_weather", with_stored=True)
    means = rollup.backfill_means(clean, first_end, last_end, lookback_days)
    snaps = rollup.snapshots_at_ends(means, lookback_days)
    stored = wh.read_excluding(spark, "weather_3day_agg", tag)
    wh.append(new_snapshots(snaps, stored, first_end, last_end), "weather_3day_agg", tag)
    return StageResult({"weather_3day_agg": tag}, wh.read_run(spark, "weather_3day_agg", tag))


def full_run(spark: SparkSession, wh: Warehouse, as_of, poll: Poll | None = None) -> dict[str, StageResult]:
    """Create missing tables, then ingest, process and aggregate in order
    with one ``as_of``, so rows ingested now are processed and counted now.
    With ``poll`` the keys are asked (see ``poll_stage``); otherwise captured
    responses are ingested."""
    as_of = as_utc(as_of)
    wh.create_tables(spark)
    return {
        "ingest": poll_stage(spark, wh, poll, as_of) if poll else ingest_stage(spark, wh, as_of),
        "process": process_stage(spark, wh, as_of),
        "aggregate": aggregate_stage(spark, wh, as_of),
    }


def _next_run(fetched_at: str, start: dt.datetime, every: dt.timedelta) -> Column:
    """The first processing run at or after a fetch time, as an instant. Runs
    are due every ``every`` from ``start`` on, which itself is not a run."""
    period = F.lit(every // dt.timedelta(microseconds=1))
    first = ntz_micros(ntz_literal(start))
    waited = ntz_micros(fetched_at) - first
    return F.timestamp_micros(first + F.greatest(waited + F.pmod(-waited, period), period))


def replay_schedule(spark: SparkSession, wh: Warehouse, start, end, every: dt.timedelta = dt.timedelta(minutes=70),
                    tag: str = "replay") -> dict[str, StageResult]:
    """Rebuild all tables from captured responses as the schedule would have
    filled them: ingestion at each fetch, processing ``every`` so often after
    ``start``, a snapshot at each midnight up to ``end``.

    Runs are not repeated one by one. A row's fetch time tells which run cleaned
    it, and each snapshot counts the rows cleaned by then, so the work does not
    grow with the number of runs. Rows whose run is due after ``end`` stay
    pending. Rows that are stored already are never revised.
    """
    start, end = as_utc(start), as_utc(end)
    wh.create_tables(spark)
    captured = wh.read(spark, "fetch_responses").where(F.col("fetched_at").between(ntz_literal(start), ntz_literal(end)))
    ingested = ingest_stage(spark, wh, end, responses=captured, tag=f"{tag}-ingest")

    due = _next_run("fetched_at", start, every)
    validated = wh.stage(spark, processing.validate(ingested.rows.where(due <= instant_literal(end))), f"{tag}/validated")
    written = f"{tag}-process"
    wh.append(processing.clean_rows(validated, due), "clean_weather", written)
    wh.append(processing.reject_rows(validated, due), "rejects", written)
    processed = StageResult({"clean_weather": written, "rejects": written}, wh.read_run(spark, "clean_weather", written))

    midnight = dt.time()
    first_end = dt.datetime.combine(start.date() + dt.timedelta(days=1), midnight)
    snapshots = snapshot_backfill(spark, wh, first_end, dt.datetime.combine(end.date(), midnight), tag=f"{tag}-aggregate")
    return {"ingest": ingested, "process": processed, "aggregate": snapshots}


def audit_stamps(spark: SparkSession, wh: Warehouse, results: dict[str, StageResult]) -> DataFrame:
    """For each audit column a run wrote: how many distinct values its new
    rows hold, and the value (one per run is the expected answer)."""
    process_tag = results["process"].tags["clean_weather"]
    aggregate_tag = results["aggregate"].tags["weather_3day_agg"]
    columns = [
        ("clean_weather", "processed_at", wh.read_run(spark, "clean_weather", process_tag)),
        ("weather_3day_agg", "aggregated_at", wh.read_run(spark, "weather_3day_agg", aggregate_tag)),
        ("weather_3day_agg", "window_end", wh.read_run(spark, "weather_3day_agg", aggregate_tag)),
        ("rejects", "rejected_at", wh.read_run(spark, "rejects", process_tag)),
    ]
    parts = [df.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("stamp"))
             for t, c, df in columns]
    stamps = parts[0]
    for p in parts[1:]:
        stamps = stamps.unionByName(p)
    return stamps.groupBy("table_name", "column_name").agg(
        F.count_distinct("stamp").alias("distinct_values"), F.max("stamp").alias("stamped_at"))
