"""Streaming versions of ingestion, processing and the rollups.

The rollups record what each micro-batch changed. Every ``COMPACT_EVERY`` batches
these records are merged day by day, so a day that no reading reaches any more is
one small file, and readers never open more folders than there are days and
recent batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.functions.timefns import day_floor, hour_floor, ntz_literal
from stratus.operators.rollup import LOOKBACK_DAYS, with_observed_at
from stratus.plans import stages
from stratus.schemas import TABLE_SCHEMAS
from stratus.sources.generations import StoredTable
from stratus.sources.tables import Warehouse

HOURLY_POLL = {"processingTime": "60 minutes"}
PROCESSING_INTERVAL = {"processingTime": "70 minutes"}
BATCH_COLUMN = "batch"
HOUR_DATE = "hour_date"
COMPACT_EVERY = 24


def table_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder with its declared schema.
    ``file_glob`` narrows the files, e.g. to one table in a shared folder."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _batch_tag(prefix: str, batch_id: int) -> str:
    return f"{prefix}-{batch_id:012d}"


def start_ingest(responses: DataFrame, wh: Warehouse, checkpoint: str, trigger=None,
                 name: str = "ingest") -> StreamingQuery:
    """Each tick's poll responses for listed keys become raw rows; failed
    attempts are recorded. A replayed tick rewrites its own rows only."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stages.ingest_stage(spark, wh, dt.datetime.now(dt.timezone.utc), responses=wh.stage(spark, batch, f"{name}/batch"),
                            tag=_batch_tag(name, batch_id))

    return (responses.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or HOURLY_POLL)).start())


def start_process(raw: DataFrame, wh: Warehouse, checkpoint: str, trigger=None,
                  name: str = "process") -> StreamingQuery:
    """Clean each new raw row as it arrives and quarantine bad ones; rows
    are stamped with their micro-batch's clock reading."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stages.process_stage(spark, wh, dt.datetime.now(dt.timezone.utc), tag=_batch_tag(name, batch_id),
                             raw=wh.stage(spark, batch, f"{name}/batch"), work=name)

    return (raw.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or PROCESSING_INTERVAL)).start())


def hourly_sums_stream(clean: DataFrame) -> DataFrame:
    """Running ``(location, hour, temp_sum, readings)`` over a clean stream.
    No watermark: a reading counts however late it arrives."""
    obs = with_observed_at(clean).where(F.col("observed_at").isNotNull())
    return obs.groupBy("location", hour_floor("observed_at").alias("hour")).agg(
        F.sum("temp_f").alias("temp_sum"), F.count("temp_f").alias("readings"))


def _log(out: str, name: str, columns: dict[str, T.DataType], date_column: str) -> StoredTable:
    schema = T.StructType([T.StructField(column, kind) for column, kind in columns.items()])
    return StoredTable(out, name, schema, date_column, BATCH_COLUMN, T.LongType())


def hour_log(out: str) -> StoredTable:
    """The hours that each micro-batch changed, filed by batch and day."""
    measures = {"temp_sum": T.DoubleType(), "readings": T.LongType(), "hourly_avg": T.DoubleType()}
    return _log(out, "hours", {"location": T.StringType(), "hour": T.TimestampNTZType(), **measures}, HOUR_DATE)


def window_log(out: str) -> StoredTable:
    """The windows that each micro-batch closed or revised."""
    bounds = {"window_start": T.TimestampNTZType(), "window_end": T.TimestampNTZType()}
    return _log(out, "windows", {"location": T.StringType(), **bounds, "avg_temp_f": T.DoubleType()}, "window_date")


def _changes(spark: SparkSession, log: StoredTable) -> DataFrame:
    """All that is on record; no rows before the first write."""
    rows = log.read(spark)
    if rows is not None:
        return rows
    return spark.createDataFrame([], T.StructType([*log.schema.fields]).add(log.run_column, log.run_type).add(log.date_column, "date"))


def _latest(rows: DataFrame, log: StoredTable, *key: str) -> DataFrame:
    """Each key's row as the last batch that changed it left it."""
    others = [c for c in log.schema.fieldNames() if c not in key]
    latest = rows.groupBy(*key, log.date_column).agg(F.max_by(F.struct(*others), BATCH_COLUMN).alias("_row"))
    return latest.select(*key, "_row.*", log.date_column)


def compact_log(spark: SparkSession, log: StoredTable, through_batch: int, *key: str) -> bool:
    """Merge the changes up to a batch, which must be the last one written."""
    return bool(log.compact(spark, through_batch, merge=lambda rows: _latest(rows, log, *key)))


def _write_changes(batch: DataFrame, out: str, batch_id: int, compact_every: int) -> None:
    """Record the hours one micro-batch changed; a replayed batch replaces its
    own files. Earlier batches are merged first, when that is due."""
    spark, log = batch.sparkSession, hour_log(out)
    if batch_id and batch_id % compact_every == 0:
        compact_log(spark, log, batch_id - 1, "location", "hour")
    changed = batch.select("location", "hour", "temp_sum", "readings", (F.col("temp_sum") / F.col("readings")).alias("hourly_avg"))
    # A day has at most 24 rows per location: one file.
    log.write(changed.withColumn(HOUR_DATE, F.to_date("hour")).repartition(HOUR_DATE), batch_id, log.content(spark))


def start_hourly_mean(clean: DataFrame, out: str, checkpoint: str, trigger=None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep hourly means up to date: each micro-batch writes the hours it
    changed, under its batch id, to ``out``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _write_changes(batch, out, batch_id, compact_every)

    return (hourly_sums_stream(clean).writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


def read_hourly_mean(spark: SparkSession, out: str, since: dt.datetime | None = None) -> DataFrame:
    """The current hourly means: the latest change of each hour. ``since``
    reads only the date partitions from that day on."""
    changes = _changes(spark, hour_log(out))
    if since is not None:
        changes = changes.where(F.col(HOUR_DATE) >= F.lit(since.date()))
    return changes.groupBy("location", "hour").agg(
        F.max_by("hourly_avg", BATCH_COLUMN).alias("hourly_avg"))


def _ends_of(hour_col: str, lookback_days: int):
    """The window ends (UTC midnights) whose window holds a given hour."""
    day = day_floor(hour_col)
    return F.explode(F.array(*[F.timestamp_add("DAY", F.lit(k), day) for k in range(1, lookback_days + 1)]))


def _closed_through(latest_hour: dt.datetime | None, delay: dt.timedelta) -> dt.datetime | None:
    """Latest midnight that event time, less ``delay``, has passed."""
    if latest_hour is None:
        return None
    mark = latest_hour + dt.timedelta(hours=1) - delay
    return mark.replace(hour=0, minute=0, second=0, microsecond=0)


def _emit(hourly: DataFrame, keys: DataFrame, lookback_days: int) -> DataFrame:
    """Window means for the given ``(location, window_end)`` keys."""
    fanned = hourly.select("location", "hourly_avg", _ends_of("hour", lookback_days).alias("window_end"))
    fanned = fanned.join(keys, ["location", "window_end"], "left_semi")
    out = fanned.groupBy("location", "window_end").agg(F.avg("hourly_avg").alias("avg_temp_f"))
    return out.select("location", F.timestamp_add("DAY", F.lit(-lookback_days), F.col("window_end"))
                      .alias("window_start"), "window_end", "avg_temp_f")


def _latest_hour(changes: DataFrame) -> dt.datetime | None:
    """The latest event hour on record; only the last day's files are read."""
    day = changes.agg(F.max(HOUR_DATE)).first()[0]
    return changes.where(F.col(HOUR_DATE) == F.lit(day)).agg(F.max("hour")).first()[0] if day else None


def _write_windows(windows: DataFrame, out: str, batch_id: int) -> None:
    log = window_log(out)
    log.write(windows.withColumn("window_date", F.to_date("window_end")).repartition("window_date"), batch_id, log.content(windows.sparkSession))


def start_rolling_mean(clean: DataFrame, out: str, checkpoint: str, trigger=None,
                       lookback_days: int = LOOKBACK_DAYS, delay: dt.timedelta = dt.timedelta(0),
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Emit each location's mean of hourly means per UTC midnight once event
    time, less ``delay``, has passed that midnight.

    Hourly sums live in the state store. Each micro-batch records the hours
    it changed, then writes, under its batch id, the windows that just closed
    plus every closed window a late reading changed, so the latest row per
    window always counts every reading. Only the date partitions those windows
    cover are read back.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % compact_every == 0:
            compact_log(spark, window_log(out), batch_id - 1, "location", "window_end")
        _write_changes(batch, out, batch_id, compact_every)
        # Read the recorded changes back rather than re-running the stateful batch.
        changes = hour_log(out).read(spark)
        changed = changes.where(F.col(BATCH_COLUMN) == batch_id)
        span = changed.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
        previous = _latest_hour(changes.where(F.col(BATCH_COLUMN) < batch_id))
        latest = max([t for t in (previous, span["last"]) if t is not None], default=None)
        now_closed = _closed_through(latest, delay)
        was_closed = _closed_through(previous, delay)
        if now_closed is None:
            return
        lookback = dt.timedelta(days=lookback_days - 1)
        starts = [t - lookback for t in (was_closed, span["first"]) if t is not None]
        since = min(starts) if was_closed is not None else None
        hourly = read_hourly_mean(spark, out, since)
        fanned = hourly.select("location", _ends_of("hour", lookback_days).alias("window_end"))
        keys = fanned.where(F.col("window_end") <= ntz_literal(now_closed))
        if was_closed is not None:
            keys = keys.where(F.col("window_end") > ntz_literal(was_closed))
            late = changed.select("location", _ends_of("hour", lookback_days).alias("window_end")).where(
                F.col("window_end") <= ntz_literal(was_closed))
            keys = keys.unionByName(late)
        _write_windows(_emit(hourly, keys.distinct(), lookback_days), out, batch_id)

    return (hourly_sums_stream(clean).writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 hour"}))
            .start())


def flush_rolling_mean(spark: SparkSession, out: str, lookback_days: int = LOOKBACK_DAYS,
                       delay: dt.timedelta = dt.timedelta(0)) -> None:
    """At the end of a bounded run, emit the windows event time has not
    closed yet, so the output covers every reading."""
    changes = hour_log(out).read(spark)
    latest = _latest_hour(changes) if changes is not None else None
    if latest is None:
        return
    closed = _closed_through(latest, delay)
    hourly = read_hourly_mean(spark, out, closed - dt.timedelta(days=lookback_days - 1))
    keys = hourly.select("location", _ends_of("hour", lookback_days).alias("window_end")).where(
        F.col("window_end") > ntz_literal(closed)).distinct()
    _write_windows(_emit(hourly, keys, lookback_days), out, changes.agg(F.max(BATCH_COLUMN)).first()[0] + 1)


def read_rolling_mean(spark: SparkSession, out: str) -> DataFrame:
    """The emitted windows, each at its latest revision."""
    log = window_log(out)
    return _latest(_changes(spark, log), log, "location", "window_end").select("location", "window_start", "window_end", "avg_temp_f")
