"""What the weather provider's responses say about places and about themselves."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.exactjson import value_types
from stratus.functions.jsonfns import with_place_fields
from stratus.operators.incremental import distinct_raw
from stratus.schemas import PLACE_FIELDS


def location_directory(raw: DataFrame) -> DataFrame:
    """The place that each requested key stood for, one row per unbroken period.

    Payloads are parsed first, so only the six place fields are shuffled. A
    location's rows are numbered in one window, which spills; its hot key costs
    time in one task, not memory.
    """
    places = with_place_fields(raw.select("id", "location", "fetched_at", "processed_at", "payload", F.xxhash64("payload").alias("_hash")))
    first = Window.partitionBy("id").orderBy(F.col("processed_at").asc_nulls_last(), "_hash")
    places = places.drop("payload").withColumn("_copy", F.row_number().over(first)).where("_copy = 1 and _ok_body")
    order = Window.partitionBy("location").orderBy("fetched_at", "id")
    place = F.struct(*PLACE_FIELDS)
    before = F.lag(place).over(order)
    starts = F.when(before.isNull() | ~place.eqNullSafe(before), 1).otherwise(0)
    periods = places.withColumn("_starts", starts).withColumn("period", F.sum("_starts").over(order))
    return periods.groupBy("location", "period").agg(
        F.min("fetched_at").alias("valid_from"), F.max("fetched_at").alias("last_seen"), F.count("*").alias("polls"),
        *(F.first(name).alias(name) for name in PLACE_FIELDS),
    )


def _count_types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: dict[tuple[str, str], list] = {}
        for payload, fetched_at in zip(batch["payload"], batch["fetched_at"]):
            for key in value_types(payload) if payload is not None else ():
                seen = found.setdefault(key, [0, fetched_at, fetched_at])
                seen[0] += 1
                seen[1], seen[2] = min(seen[1], fetched_at), max(seen[2], fetched_at)
        yield pd.DataFrame([(*key, *seen) for key, seen in found.items()], columns=["path", "type", "rows", "first", "last"])


def payload_shape_report(raw: DataFrame) -> DataFrame:
    """Every path and value type in the stored payloads, with the number of raw
    ids that have it and when it was first and last seen. Each batch of payloads
    is counted where it is; only the counts are shuffled after that."""
    counted = distinct_raw(raw, ("fetched_at", "payload")).select("fetched_at", "payload").mapInPandas(
        _count_types, "path string, type string, rows long, first timestamp_ntz, last timestamp_ntz")
    return counted.groupBy("path", "type").agg(
        F.sum("rows").alias("rows"), F.min("first").alias("first_fetched_at"), F.max("last").alias("last_fetched_at"))


def current_conditions(locations: DataFrame, clean: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each listed location's newest reading beside its newest three-day mean.
    Each task keeps one row per location before anything is shuffled."""
    reading = ("fetched_at", "last_updated", "temp_c", "temp_f", "condition")
    newest = _newest(clean, ("fetched_at", "processed_at"), reading)
    mean = _newest(snapshots, ("window_end", "aggregated_at"), ("window_end", "avg_temp_f"))
    joined = locations.select("location").distinct().join(newest, "location", "left").join(mean, "location", "left")
    return joined.select("location", *reading, "window_end", "avg_temp_f", (F.col("temp_f") - F.col("avg_temp_f")).alias("departure_f"))


def _newest(rows: DataFrame, times: tuple[str, str], columns: tuple[str, ...]) -> DataFrame:
    """One row per location: the latest by ``times``, then the smallest id."""
    first = Window.partitionBy("location").orderBy(*(F.col(t).desc() for t in times), "id")
    return rows.withColumn("_place", F.row_number().over(first)).where("_place = 1").select("location", *columns)
