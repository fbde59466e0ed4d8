"""Runnable jobs: each takes a session and a folder holding the tables as
``<name>.parquet`` and returns its result as a DataFrame.

Read-only jobs read the tables with their declared schemas. Jobs that write
work on a fresh warehouse under the session's shared folder
(``spark.checkpoint.dir``), seeded with the given tables, which are never
modified. Defaults are the pipeline's: a three-day lookback and a run at
2025-12-01 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.timefns import event_time, hour_floor, local_to_utc
from stratus.operators import incremental, ingest, monitoring, processing, provider, quality, rollup
from stratus.plans import maintenance, stages
from stratus.session import new_run_folder, shared_folder
from stratus.sources import exchange
from stratus.sources.fetch import replay_latest
from stratus.sources.tables import Warehouse, read_declared
from stratus.streaming import pipeline as streams

AS_OF = dt.datetime(2025, 12, 1)
BOUNDED_AS_OF = dt.datetime(2025, 11, 15)
SOURCE_TZ = "America/New_York"
BACKFILL_FIRST_END = dt.datetime(2025, 9, 4)
BACKFILL_LAST_END = dt.datetime(2025, 12, 1)
REPLAY_START = dt.datetime(2025, 9, 1)


def _t(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_declared(spark, f"{data_dir.rstrip('/')}/{table}.parquet", table)


def _warehouse(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    return Warehouse.over(new_run_folder(spark, purpose), data_dir)


# -- rollups -------------------------------------------------------------------------


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temp_f per location and clock hour of event time."""
    return rollup.hourly_mean(_t(spark, data_dir, "clean_weather"))


def three_day_mean(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each location's mean of hourly mean temp_f over the three days before as_of, unbounded above."""
    return rollup.three_day_mean(_t(spark, data_dir, "clean_weather"), as_of)


def three_day_mean_bounded(spark: SparkSession, data_dir: str, as_of=BOUNDED_AS_OF) -> DataFrame:
    """Three-day mean of hourly means for a past run time, ignoring readings at or after it."""
    return rollup.three_day_mean(_t(spark, data_dir, "clean_weather"), as_of, bounded=True)


def three_day_mean_local_zone(spark: SparkSession, data_dir: str, as_of=AS_OF, source_tz=SOURCE_TZ) -> DataFrame:
    """Three-day mean of hourly means with local event times first converted to UTC."""
    return rollup.three_day_mean(_t(spark, data_dir, "clean_weather"), as_of, source_tz=source_tz)


def rolling_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-day mean of hourly means per location at every UTC midnight, in one pass."""
    return rollup.rolling_history(_t(spark, data_dir, "clean_weather"))


def rolling_history_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling history counting, at each midnight, only rows cleaned by then."""
    return rollup.rolling_history_as_known(_t(spark, data_dir, "clean_weather"))


def trailing_filter(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Clean rows with event time at or after as_of minus three days, with their event time."""
    return rollup.trailing_filter(_t(spark, data_dir, "clean_weather"), as_of)


def stamp_window(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Three-day means labelled with the run's window bounds."""
    means = rollup.three_day_mean(_t(spark, data_dir, "clean_weather"), as_of)
    return rollup.stamp_window(means, as_of)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored snapshot is from its window recomputed over today's clean rows."""
    return rollup.snapshot_drift(_t(spark, data_dir, "weather_3day_agg"), _t(spark, data_dir, "clean_weather"))


def subtract_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored snapshot's window end minus three days, and whether its start agrees."""
    return quality.snapshot_windows(_t(spark, data_dir, "weather_3day_agg"))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of stored snapshots, listed keys with and without one."""
    return quality.snapshot_coverage(_t(spark, data_dir, "locations"), _t(spark, data_dir, "weather_3day_agg"))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored snapshot per location, for serving."""
    return quality.latest_snapshot(_t(spark, data_dir, "weather_3day_agg"))


def snapshot_repeat_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with more than one stored snapshot for one UTC day."""
    return quality.snapshot_repeat_check(_t(spark, data_dir, "weather_3day_agg"))


def stale_locations(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Listed keys that would get no snapshot at as_of, with their latest event time."""
    return quality.stale_locations(_t(spark, data_dir, "locations"), _t(spark, data_dir, "clean_weather"), as_of)


# -- event-time columns --------------------------------------------------------------


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's event-time text as a zoneless timestamp, null when not a time."""
    clean = _t(spark, data_dir, "clean_weather")
    return clean.select("id", "last_updated", event_time("last_updated").alias("observed_at"))


def truncate_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event time floored to its clock hour, the same in every session zone."""
    clean = _t(spark, data_dir, "clean_weather").select("id", event_time("last_updated").alias("observed_at"))
    return clean.select("id", "observed_at", hour_floor("observed_at").alias("hour"))


def zone_coercion(spark: SparkSession, data_dir: str, source_tz=SOURCE_TZ) -> DataFrame:
    """Local event times converted from a source zone to UTC wall time."""
    clean = _t(spark, data_dir, "clean_weather").select("id", event_time("last_updated").alias("observed_at"))
    return clean.select("id", "observed_at", local_to_utc("observed_at", source_tz).alias("observed_utc"))


# -- payloads and processing ---------------------------------------------------------


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payloads that are not exactly one JSON object, kept for diagnosis."""
    return processing.json_parse_failures(_t(spark, data_dir, "raw_weather"))


def json_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested condition text of each raw payload."""
    return processing.condition_text(_t(spark, data_dir, "raw_weather"))


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 typed fields of each raw payload, null where absent or mistyped."""
    return processing.flatten_payload(_t(spark, data_dir, "raw_weather"))


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw payload's failing fields, empty when it can become a clean row."""
    return processing.required_fields(_t(spark, data_dir, "raw_weather"))


def carry_lineage(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Lineage columns of rows being cleaned, stamped with the run time."""
    return processing.carry_lineage(_t(spark, data_dir, "raw_weather"), as_of)


def current_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-field summary of each clean reading."""
    return processing.current_summary(_t(spark, data_dir, "clean_weather"))


def reject_rows(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Runs processing and returns the pending rows it quarantined, with every reason."""
    wh = _warehouse(spark, data_dir, "rejects")
    result = stages.process_stage(spark, wh, as_of)
    return wh.read_run(spark, "rejects", result.tags["rejects"]).select(
        "raw_id", "location", "payload", "errors", "rejected_at")


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pending raw rows fail validation, per location and reason.
    The reasons are checkpointed, without the bodies: Spark would otherwise copy
    the parse into the filter for failing rows, many times per payload."""
    queue = incremental.pending_rows(_t(spark, data_dir, "raw_weather"), _t(spark, data_dir, "clean_weather"))
    shared_folder(spark)
    no_body = F.lit(None).cast("string").alias("payload")
    validated = processing.validate(queue).select("id", "location", "errors", no_body).checkpoint()
    return processing.reject_reason_summary(processing.reject_rows(validated, AS_OF))


# -- work queue and lineage ----------------------------------------------------------


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processing work queue: unmarked raw rows no clean row refers to.
    The queue's ids are found first and checkpointed; the wide raw rows are
    fetched with a broadcast of them when they are few."""
    raw, clean = _t(spark, data_dir, "raw_weather"), _t(spark, data_dir, "clean_weather")
    shared_folder(spark)
    ids = incremental.pending_ids(raw, clean).checkpoint(eager=True)
    return incremental.pending_rows(raw, clean, ids=incremental.small_or_shuffled(ids))


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row with its effective marker: its own, else its first clean time."""
    return incremental.mark_processed(_t(spark, data_dir, "raw_weather"), _t(spark, data_dir, "clean_weather"))


def clean_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per raw id, the first written."""
    return incremental.clean_duplicate_repair(_t(spark, data_dir, "clean_weather"))


def raw_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites the raw table with each stored row once."""
    return maintenance.raw_duplicate_repair(spark, _warehouse(spark, data_dir, "raw-repair"))


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes copies, corrects markers and requeues lost readings; returns the new raw table."""
    return maintenance.repair_warehouse(spark, _warehouse(spark, data_dir, "repair"))


def adopt_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves stored rows to the ids that their natural keys give; returns old and new ids."""
    return maintenance.adopt_stable_ids(spark, _warehouse(spark, data_dir, "adopt"))


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw id clean rows refer to, how many raw rows hold it."""
    return quality.lookup_by_id(_t(spark, data_dir, "clean_weather"), _t(spark, data_dir, "raw_weather"))


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose raw row is gone."""
    return quality.orphan_check(_t(spark, data_dir, "clean_weather"), _t(spark, data_dir, "raw_weather"))


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored more than once, or null, in the raw, clean and snapshot tables."""
    return quality.duplicate_key_check({
        t: _t(spark, data_dir, t) for t in ("raw_weather", "clean_weather", "weather_3day_agg")})


def marker_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose marker disagrees with the clean table."""
    return quality.marker_consistency_check(_t(spark, data_dir, "raw_weather"), _t(spark, data_dir, "clean_weather"))


def natural_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """(location, fetch time) pairs stored under more than one raw id."""
    return quality.natural_key_check(_t(spark, data_dir, "raw_weather"))


def unknown_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings for locations missing from the key table."""
    return quality.unknown_location_check(_t(spark, data_dir, "raw_weather"), _t(spark, data_dir, "locations"))


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that no longer match their raw payload, field by field."""
    return quality.lineage_audit(_t(spark, data_dir, "clean_weather"), _t(spark, data_dir, "raw_weather"))


def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row with the deterministic id its natural key gives."""
    from stratus.functions.ids import raw_id as natural_raw_id
    rows = incremental.distinct_raw(_t(spark, data_dir, "raw_weather"), ("id", "location", "fetched_at"))
    return rows.withColumn("natural_id", natural_raw_id("location", "fetched_at"))


# -- monitoring ----------------------------------------------------------------------


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and age of the processing queue per location."""
    return monitoring.pending_backlog(_t(spark, data_dir, "raw_weather"), _t(spark, data_dir, "clean_weather"))


def pending_rows_by_age(spark: SparkSession, data_dir: str, as_of=AS_OF, max_age=dt.timedelta(minutes=70)) -> DataFrame:
    """Backlog rows older than the time between two processing runs, per location."""
    return monitoring.pending_rows_by_age(_t(spark, data_dir, "raw_weather"), _t(spark, data_dir, "clean_weather"), as_of, max_age)


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages: unbroken stretches of hours without a stored poll per listed location."""
    return monitoring.poll_gaps(_t(spark, data_dir, "locations"), _t(spark, data_dir, "raw_weather"))


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperatures, strongest gust and prevailing condition per location."""
    return monitoring.daily_weather_summary(_t(spark, data_dir, "clean_weather"))


def daily_operations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health of the whole flow, one line per day."""
    tables = ("locations", "fetch_responses", "raw_weather", "clean_weather", "weather_3day_agg")
    return monitoring.daily_operations_report(*(_t(spark, data_dir, t) for t in tables))


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed location's newest reading beside its newest three-day mean."""
    return provider.current_conditions(*(_t(spark, data_dir, t) for t in ("locations", "clean_weather", "weather_3day_agg")))


def location_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place that each polled key stood for, and since when."""
    return provider.location_directory(_t(spark, data_dir, "raw_weather"))


def payload_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path and value type found in the stored payloads, and when."""
    return provider.payload_shape_report(_t(spark, data_dir, "raw_weather"))


def processing_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from fetch to clean per location."""
    return monitoring.processing_delay_stats(_t(spark, data_dir, "clean_weather"))


def event_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours by which event times trail poll times, per location."""
    return monitoring.event_time_lag(_t(spark, data_dir, "clean_weather"))


def condition_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition texts folded by case and white space, with their spellings."""
    return monitoring.condition_vocabulary(_t(spark, data_dir, "clean_weather"))


def ingest_cycle_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored per hourly poll cycle and how long storing them took."""
    return monitoring.ingest_cycle_timing(_t(spark, data_dir, "raw_weather"))


# -- keys and poll responses ---------------------------------------------------------


def location_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key once: what one polling cycle requests."""
    return ingest.location_source(_t(spark, data_dir, "locations"))


def key_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key with its integer value and canonical integer text."""
    return ingest.key_to_string(_t(spark, data_dir, "locations"))


def status_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every poll attempt with whether it may reach the raw table."""
    return ingest.status_gate(_t(spark, data_dir, "fetch_responses"))


def fetch_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed poll attempts per location and status."""
    return ingest.fetch_failure_summary(_t(spark, data_dir, "fetch_responses"))


def redact_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed poll attempts with credentials removed from their error text."""
    return ingest.failed_attempts(_t(spark, data_dir, "fetch_responses"))


# -- stages and table round trips ----------------------------------------------------


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every pipeline table that is missing in a warehouse seeded with
    the given tables; report each table's column count and rows."""
    wh = _warehouse(spark, data_dir, "create")
    wh.create_tables(spark)
    from stratus.schemas import TABLE_SCHEMAS
    parts = [wh.read(spark, t).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(t).alias("table_name"), F.lit(len(TABLE_SCHEMAS[t].fields)).alias("columns"), "rows")
        for t in TABLE_SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table read with its declared schema."""
    return _t(spark, data_dir, "raw_weather")


def raw_append(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Appends each passing poll response once as a raw row; returns the new rows."""
    wh = _warehouse(spark, data_dir, "raw-append")
    return stages.raw_append(spark, wh, _t(spark, data_dir, "fetch_responses"), as_of).rows.select(
        "id", "location", "fetched_at", "processed_at", "payload")


def ingest_stage(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Ingests captured responses for listed keys; returns the new raw rows."""
    wh = _warehouse(spark, data_dir, "ingest")
    return stages.ingest_stage(spark, wh, as_of).rows.select(
        "id", "location", "fetched_at", "processed_at", "payload")


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer per listed key, replayed from the captured responses."""
    return replay_latest(ingest.location_source(_t(spark, data_dir, "locations")), _t(spark, data_dir, "fetch_responses"))


def poll_stage(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Polls every listed key once, replaying captured responses; returns the new raw rows."""
    wh = _warehouse(spark, data_dir, "poll")
    responses = _t(spark, data_dir, "fetch_responses")
    return stages.poll_stage(spark, wh, lambda keys: replay_latest(keys, responses), as_of).rows.select(
        "id", "location", "fetched_at", "processed_at", "payload")


def process_stage(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Cleans every pending raw row and quarantines bad ones; returns the new clean rows."""
    wh = _warehouse(spark, data_dir, "process")
    return stages.process_stage(spark, wh, as_of).rows.select(*_CLEAN_OUT)


def clean_rebuild(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Rebuilds the whole clean table from the stored payloads; returns the new table."""
    return maintenance.clean_rebuild(spark, _warehouse(spark, data_dir, "rebuild"), as_of)


def clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean table partitioned by observation date and reads it back."""
    wh = Warehouse(root=new_run_folder(spark, "clean-append"))
    clean = rollup.with_observed_at(_t(spark, data_dir, "clean_weather"))
    wh.append(clean, "clean_weather", "copy")
    return wh.read_run(spark, "clean_weather", "copy").select(*_CLEAN_OUT, "observed_date")


def aggregate_stage(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The daily run: appends each location's three-day snapshot; returns the new rows."""
    wh = _warehouse(spark, data_dir, "aggregate")
    return stages.aggregate_stage(spark, wh, as_of).rows.select(*_SNAPSHOT_OUT)


def snapshot_append(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The whole snapshot history after the daily run at as_of."""
    wh = _warehouse(spark, data_dir, "snapshot-append")
    stages.aggregate_stage(spark, wh, as_of)
    return wh.read(spark, "weather_3day_agg").select(*_SNAPSHOT_OUT)


def snapshot_backfill(spark: SparkSession, data_dir: str, first_end=BACKFILL_FIRST_END,
                      last_end=BACKFILL_LAST_END) -> DataFrame:
    """Appends what the daily run would have stored at each past midnight."""
    wh = _warehouse(spark, data_dir, "backfill")
    return stages.snapshot_backfill(spark, wh, first_end, last_end).rows.select(*_SNAPSHOT_OUT)


def full_run(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Creates tables, then ingests, processes and aggregates with one as_of; returns the new snapshots."""
    wh = _warehouse(spark, data_dir, "full-run")
    return stages.full_run(spark, wh, as_of)["aggregate"].rows.select(*_SNAPSHOT_OUT)


def schedule_replay(spark: SparkSession, data_dir: str, start=REPLAY_START, end=AS_OF) -> DataFrame:
    """Rebuilds all tables from the captured responses, as the schedule would
    have filled them from ``start`` to ``end``; returns the snapshots."""
    wh = Warehouse.over(new_run_folder(spark, "replay"), data_dir, tables=("locations", "fetch_responses"))
    stages.replay_schedule(spark, wh, start, end)
    return wh.read(spark, "weather_3day_agg").select(*_SNAPSHOT_OUT)


def audit_timestamps(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Runs full_run and reports the distinct values of each audit column it wrote."""
    wh = _warehouse(spark, data_dir, "audit")
    results = stages.full_run(spark, wh, as_of)
    return stages.audit_stamps(spark, wh, results)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table after export to CSV and import with the declared schema."""
    folder = new_run_folder(spark, "csv")
    return exchange.csv_roundtrip(spark, _t(spark, data_dir, "clean_weather"), f"{folder}/clean_weather_csv")


# -- streams -------------------------------------------------------------------------
# Each job runs its stream over the table's current files until they are all
# consumed (an available-now trigger), then returns what the stream produced.

_NOW = {"availableNow": True}


def _stream_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # As a pattern, the path may name one file or a folder of files.
    return streams.table_stream(spark, f"{data_dir}/{{{table}.parquet}}", table)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion as a stream over the poll responses; returns the raw rows it appended."""
    wh = _warehouse(spark, data_dir, "stream-ingest")
    wh.create_tables(spark, ("raw_weather", "fetch_failures"))
    query = streams.start_ingest(_stream_of(spark, data_dir, "fetch_responses"), wh,
                                 f"{wh.root}/_checkpoints/ingest", trigger=_NOW)
    query.awaitTermination()
    return wh.read_appended(spark, "raw_weather").select("id", "location", "fetched_at", "processed_at", "payload")


def stream_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing as a stream over the raw table; returns the clean rows it appended."""
    wh = _warehouse(spark, data_dir, "stream-process")
    wh.create_tables(spark, ("clean_weather", "rejects"))
    query = streams.start_process(_stream_of(spark, data_dir, "raw_weather"), wh,
                                  f"{wh.root}/_checkpoints/process", trigger=_NOW)
    query.awaitTermination()
    return wh.read_appended(spark, "clean_weather").select(*_CLEAN_OUT)


def stream_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means kept by a stream over the clean table."""
    folder = new_run_folder(spark, "stream-hourly")
    query = streams.start_hourly_mean(_stream_of(spark, data_dir, "clean_weather"), f"{folder}/hourly",
                                      f"{folder}/_checkpoint", trigger=_NOW)
    query.awaitTermination()
    return streams.read_hourly_mean(spark, f"{folder}/hourly")


def stream_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling three-day means emitted by a stream as event time passes each midnight."""
    folder = new_run_folder(spark, "stream-rolling")
    query = streams.start_rolling_mean(_stream_of(spark, data_dir, "clean_weather"), f"{folder}/rolling",
                                       f"{folder}/_checkpoint", trigger=_NOW)
    query.awaitTermination()
    streams.flush_rolling_mean(spark, f"{folder}/rolling")
    return streams.read_rolling_mean(spark, f"{folder}/rolling")


_CLEAN_OUT = (
    "id", "raw_id", "location", "fetched_at", "processed_at", "last_updated", "temp_c", "temp_f", "condition",
    "wind_mph", "wind_kph", "humidity", "feelslike_c", "feelslike_f", "windchill_c", "windchill_f",
    "heatindex_c", "heatindex_f", "dewpoint_c", "dewpoint_f", "uv", "gust_mph", "gust_kph", "observed_at",
)
_SNAPSHOT_OUT = ("id", "location", "window_start", "window_end", "avg_temp_f", "aggregated_at")
