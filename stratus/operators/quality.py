"""Data-quality checks. Each returns the violations, so an empty result
means the property holds, and each reduces rows by key before any join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.timefns import as_utc, format_micros, instant_to_utc_wall, ntz_literal
from stratus.operators.incremental import distinct_raw
from stratus.operators.ingest import location_source
from stratus.operators.rollup import LOOKBACK_DAYS, with_observed_at
from stratus.schemas import PAYLOAD_FIELDS


def duplicate_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids stored more than once, plus one row per table for null ids."""
    parts = [df.select(F.lit(name).alias("table_name"), F.col("id")) for name, df in tables.items()]
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    counted = ids.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where((F.col("copies") > 1) | F.col("id").isNull())


def orphan_check(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean rows whose raw_id matches no raw id."""
    return clean.select("id", "raw_id", "location").join(
        raw.select(F.col("id").alias("raw_id")), "raw_id", "left_anti").select("id", "raw_id", "location")


def lookup_by_id(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """For each raw id clean rows refer to, how many stored raw rows hold it."""
    wanted = clean.select("raw_id").distinct()
    held = raw.groupBy(F.col("id").alias("raw_id")).agg(F.count(F.lit(1)).alias("matches"))
    return wanted.join(held, "raw_id", "left").select(
        "raw_id", F.coalesce(F.col("matches"), F.lit(0)).alias("matches"))


def marker_consistency_check(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw rows cleaned but unmarked, or marked with no clean row."""
    rows = distinct_raw(raw, ("id", "location", "processed_at"))
    counts = clean.groupBy(F.col("raw_id").alias("id")).agg(F.count(F.lit(1)).alias("clean_rows"))
    joined = rows.join(counts, "id", "left").withColumn("clean_rows", F.coalesce("clean_rows", F.lit(0)))
    issue = (F.when(F.col("processed_at").isNull() & (F.col("clean_rows") > 0), F.lit("unmarked"))
             .when(F.col("processed_at").isNotNull() & (F.col("clean_rows") == 0), F.lit("no_clean_row")))
    return joined.select("id", "location", "processed_at", issue.alias("issue"), "clean_rows").where(
        F.col("issue").isNotNull())


def natural_key_check(raw: DataFrame) -> DataFrame:
    """(location, fetched_at) pairs stored under two or more distinct ids."""
    keys = raw.select("location", "fetched_at", "id").distinct()
    return keys.groupBy("location", "fetched_at").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") >= 2)


def unknown_location_check(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Stored locations that are not in the key table, with how many ids."""
    per_id = distinct_raw(raw, ("id", "location", "fetched_at"))
    per_location = per_id.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_location.join(location_source(locations), "location", "left_anti")


def stale_locations(locations: DataFrame, clean: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Listed keys that would get no snapshot at ``as_of``: no reading with
    event time at or after the cutoff. Shows each key's latest event time."""
    cutoff = ntz_literal(as_utc(as_of) - dt.timedelta(days=lookback_days))
    obs = with_observed_at(clean).select("location", "observed_at")
    per_location = obs.groupBy("location").agg(
        F.max("observed_at").alias("last_observed_at"),
        F.max((F.col("observed_at") >= cutoff).cast("int")).alias("_fresh"),
    )
    keys = location_source(locations)
    joined = keys.join(per_location, "location", "left")
    return joined.where(F.coalesce(F.col("_fresh"), F.lit(0)) == 0).select("location", "last_observed_at")


def snapshot_repeat_check(snapshots: DataFrame) -> DataFrame:
    """Locations with two or more snapshots for one UTC day."""
    day = F.to_date(instant_to_utc_wall("window_end")).alias("day")
    return snapshots.groupBy("location", day).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("avg_temp_f").alias("min_avg_temp_f"),
        F.max("avg_temp_f").alias("max_avg_temp_f"),
    ).where(F.col("snapshots") >= 2)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Each location's latest snapshot: greatest window_end, then greatest
    aggregated_at, then smallest id."""
    cols = snapshots.columns
    row = F.struct(*[F.col(c) for c in cols])
    per_stamp = snapshots.groupBy("location", "window_end", "aggregated_at").agg(
        F.min_by(row, F.col("id")).alias("_row"))
    best = per_stamp.groupBy("location").agg(
        F.max_by(F.col("_row"), F.struct("window_end", "aggregated_at")).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def lineage_audit(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean rows that no longer match their raw payload: one row per clean
    id and differing column, both values as text. Raw payloads are parsed
    before the join, so only parsed fields are shuffled."""
    from stratus.operators.processing import parsed_rows

    raw_fields = parsed_rows(raw).select(
        "id", *[F.col(c).alias(f"r_{c}") for c in ("location", "fetched_at", *PAYLOAD_FIELDS)])
    pairs = clean.select(
        F.col("id").alias("_clean_id"), F.col("raw_id").alias("id"),
        *[F.col(c).alias(f"c_{c}") for c in ("location", "fetched_at", *PAYLOAD_FIELDS)],
    ).join(raw_fields, "id", "inner")
    names = ("location", "fetched_at", *PAYLOAD_FIELDS)
    differs = {n: ~F.col(f"c_{n}").eqNullSafe(F.col(f"r_{n}")) for n in names}
    # Nearly every pair matches: keep the rare differing pairs before
    # building one row per compared column.
    any_diff = differs[names[0]]
    for n in names[1:]:
        any_diff = any_diff | differs[n]
    checks = []
    for name in names:
        c_val, r_val = F.col(f"c_{name}"), F.col(f"r_{name}")
        as_text = format_micros if name == "fetched_at" else (lambda c: c.cast("string"))
        checks.append(F.struct(
            F.lit(name).alias("column"),
            as_text(c_val).alias("clean_value"),
            as_text(r_val).alias("raw_value"),
            differs[name].alias("_differs"),
        ))
    diffs = pairs.where(any_diff).select(F.col("_clean_id").alias("id"), F.explode(F.array(*checks)).alias("_d"))
    return diffs.where("_d._differs").select("id", "_d.column", "_d.clean_value", "_d.raw_value")


def snapshot_windows(snapshots: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each stored snapshot's window end minus the lookback, and whether the
    stored window start equals it."""
    cutoff = F.timestamp_add("HOUR", F.lit(-24 * lookback_days), F.col("window_end"))  # whole days on the UTC clock
    return snapshots.select("id", "location", "window_start", "window_end", cutoff.alias("cutoff"),
                            (F.col("window_start") == cutoff).alias("consistent"))


def snapshot_coverage(locations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per UTC day from the first to the last stored window end, how many
    listed keys have a snapshot and how many have none. Days on which no run
    stored anything are listed too."""
    keys = location_source(locations)
    listed = keys.count()
    per_day = snapshots.select("location", F.to_date(instant_to_utc_wall("window_end")).alias("day")).distinct()
    span = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    found = per_day.join(keys, "location", "left_semi").groupBy("day").agg(F.count(F.lit(1)).alias("covered"))
    covered = F.coalesce("covered", F.lit(0))
    return days.join(found, "day", "left").select("day", covered.alias("covered"), (F.lit(listed) - covered).alias("missing"))
