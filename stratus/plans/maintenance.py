"""Upkeep of a warehouse: tables are repaired, moved to other ids or compacted.

Every job works out the new rows first and then replaces the tables in one step,
so a run that stops part-way leaves them as they were, and running it again after
it is done changes nothing.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.ids import clean_id, raw_id, snapshot_id
from stratus.functions.timefns import as_utc, instant_literal
from stratus.operators import incremental, processing, rollup
from stratus.schemas import PARTITION_COLUMN
from stratus.sources.generations import MAX_ROWS
from stratus.sources.tables import Warehouse, new_run_tag


def raw_duplicate_repair(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Replace the raw table by its rows with each id once."""
    wh.replace(spark, {"raw_weather": incremental.raw_duplicate_repair(wh.read(spark, "raw_weather"))})
    return wh.read(spark, "raw_weather")


def clean_rebuild(spark: SparkSession, wh: Warehouse, as_of) -> DataFrame:
    """Replace the clean table by one built anew from all stored payloads, as
    after a change of the parser, and the rejects by those it finds.

    A row keeps the earliest time at which it was cleaned before, so past runs
    can still be recomputed. Clean rows whose raw row is gone are copied.
    """
    as_of = as_utc(as_of)
    raw, clean = wh.read(spark, "raw_weather"), rollup.with_observed_at(wh.read(spark, "clean_weather"))
    first = clean.groupBy(F.col("raw_id").alias("id")).agg(F.min("processed_at").alias("_first"))
    validated = wh.stage(spark, processing.validate(incremental.distinct_raw(raw)), f"rebuild-{new_run_tag(as_of)}")
    rebuilt = processing.clean_rows(validated.join(first, "id", "left"), F.coalesce("_first", instant_literal(as_of)))
    orphans = clean.join(raw.select(F.col("id").alias("raw_id")), "raw_id", "left_anti")
    wh.replace(spark, {"clean_weather": rebuilt.unionByName(orphans), "rejects": processing.reject_rows(validated, as_of)})
    return wh.read(spark, "clean_weather")


def repair_warehouse(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Put the raw and the clean table back in order after crashes.

    Each id is stored once, and so is the cleaning of each raw row (the first
    one stays). A marker stands exactly where a clean row does: readings whose
    cleaning was lost go back to the queue. Returns the new raw table.
    """
    raw, clean = wh.read(spark, "raw_weather"), wh.read(spark, "clean_weather")
    cleaned = clean.groupBy(F.col("raw_id").alias("id")).agg(F.min("processed_at").alias("_cleaned"), F.lit(True).alias("_known"))
    marked = incremental.distinct_raw(raw).join(cleaned, "id", "left")
    marked = marked.withColumn("processed_at", F.when(F.col("_known"), F.coalesce("processed_at", "_cleaned")))
    wh.replace(spark, {"raw_weather": marked, "clean_weather": rollup.with_observed_at(incremental.clean_duplicate_repair(clean))})
    return wh.read(spark, "raw_weather")


def _first_per_key(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``kept``: true on the first row of each ``key``."""
    place = F.row_number().over(Window.partitionBy("key").orderBy(*order, "id"))
    return rows.withColumn("kept", place == 1)


def adopt_stable_ids(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Give stored rows the ids that today's stages compute from their natural
    keys, so that storing or cleaning the same poll again adds nothing.

    Rows that turn out to be the same one are merged: of clean rows and snapshots
    the first written stays, of raw rows the one that the kept clean row refers
    to. Clean rows follow their raw rows. Returns ``table_name``, ``old_id``,
    ``new_id`` and ``kept`` for every id. Rejects are not moved; those rows are
    rejected once more under their new ids.
    """
    # Rows travel with their short natural keys; the long ids are computed from them at the end.
    run, key = f"adopt-{new_run_tag()}", F.struct("location", "fetched_at")
    new_raw_id = raw_id(F.col("key.location"), F.col("key.fetched_at"))
    stored = wh.read(spark, "raw_weather")
    counted = stored.select("id", "location", "fetched_at", "processed_at", F.count("*").over(Window.partitionBy("id")).alias("copies"))
    raw = incremental.distinct_raw(counted, ("location", "fetched_at", "processed_at", "copies"))
    raw = wh.stage(spark, raw.select("id", key.alias("key"), "processed_at", "copies"), f"{run}/raw")
    clean = wh.read(spark, "clean_weather").join(raw.select(F.col("id").alias("raw_id"), "key"), "raw_id", "left")
    clean = _first_per_key(clean.withColumn("key", F.coalesce("key", key)), F.col("processed_at"))
    clean = wh.stage(spark, clean, f"{run}/clean")
    referred = clean.where("kept").select(F.col("raw_id").alias("id")).distinct().withColumn("_referred", F.lit(True))
    raw = _first_per_key(raw.join(referred, "id", "left"), F.col("_referred").asc_nulls_last(), F.col("processed_at").asc_nulls_last())
    raw = wh.stage(spark, raw.select("id", "key", "copies", "kept"), f"{run}/kept-raw").withColumn("new_id", new_raw_id)
    snapshots = wh.read(spark, "weather_3day_agg").withColumn("key", F.struct("location", "window_end"))
    snapshots = _first_per_key(snapshots, F.col("aggregated_at"))

    def moved_ids(table: str, rows: DataFrame, new_id: Column) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), F.col("id").alias("old_id"), new_id.alias("new_id"), "kept")

    def each_id(rows: DataFrame) -> DataFrame:
        return rows.groupBy("id").agg(F.first("key").alias("key"), F.max("kept").alias("kept"))

    moved = moved_ids("raw_weather", raw, F.col("new_id"))
    moved = moved.unionByName(moved_ids("clean_weather", each_id(clean), clean_id(new_raw_id)))
    moved = moved.unionByName(moved_ids("weather_3day_agg", each_id(snapshots), snapshot_id(F.col("key.location"), F.col("key.window_end"))))
    moved = wh.stage(spark, moved, f"{run}/ids")

    # Payloads are only read now. Most rows stay as they are, so only those with copies are brought together.
    merged = wh.stage(spark, raw.where("copies > 1 or not kept").select("id", "new_id", "kept"), f"{run}/merged")
    merged = incremental.small_or_shuffled(merged)
    single = stored.where("id is not null").join(merged, "id", "left_anti").withColumn("new_id", raw_id())
    stays = merged.where("kept").select("id", "new_id")
    whole = single.unionByName(incremental.distinct_raw(stored.join(stays, "id", "left_semi")).join(stays, "id"))
    wh.replace(spark, {
        "raw_weather": whole.drop("id").withColumnRenamed("new_id", "id"),
        "clean_weather": rollup.with_observed_at(clean.where("kept").withColumn("raw_id", new_raw_id).withColumn("id", clean_id())),
        "weather_3day_agg": snapshots.where("kept").withColumn("id", snapshot_id()),
    })
    return moved


def compact_tables(spark: SparkSession, wh: Warehouse, tables=("raw_weather", "clean_weather", "weather_3day_agg"), max_rows: int = MAX_ROWS) -> DataFrame:
    """Merge each table's small files, date by date. Returns ``table_name``,
    ``partition_date``, ``rows``, ``files_before`` and ``files_after``."""
    found = []
    for table in tables:
        merged = wh.compact(spark, table, max_rows)
        merged = spark.createDataFrame(pa.table({"_date": pa.array(merged.keys(), pa.date32()), "_files": pa.array(merged.values(), pa.int64())}))
        after = wh.stored(table).files(spark).groupBy(F.col(PARTITION_COLUMN[table]).alias("partition_date")).agg(F.sum("rows").alias("rows"), F.count("*").alias("files_after"))
        both = after.join(F.broadcast(merged), F.col("partition_date").eqNullSafe(F.col("_date")), "left")  # one row per calendar day
        found.append(both.select(F.lit(table).alias("table_name"), "partition_date", "rows", F.coalesce("_files", "files_after").alias("files_before"), "files_after"))
    report = found[0]
    for part in found[1:]:
        report = report.unionByName(part)
    return report
