"""Operational views: backlog, delays, provider lag and poll-cycle timing.
All are one aggregate over a scan, with partial aggregation before the
shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.timefns import hour_floor, instant_to_utc_wall, ntz_literal, ntz_micros, seconds_between
from stratus.operators.ingest import location_source, passed
from stratus.operators.incremental import pending_rows
from stratus.operators.rollup import with_observed_at


def pending_backlog(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Size and age of the processing queue per location."""
    queue = pending_rows(raw, clean, columns=("id", "location", "fetched_at", "processed_at"))
    return queue.groupBy("location").agg(
        F.count(F.lit(1)).alias("pending"),
        F.min("fetched_at").alias("oldest_fetched_at"),
        F.max("fetched_at").alias("newest_fetched_at"),
    )


def pending_rows_by_age(raw: DataFrame, clean: DataFrame, as_of: dt.datetime, max_age: dt.timedelta) -> DataFrame:
    """Per location, the pending rows fetched more than ``max_age`` before
    ``as_of``: their number, the oldest fetch time and its age in minutes."""
    queue = pending_rows(raw, clean, columns=("id", "location", "fetched_at", "processed_at"))
    late = queue.where(F.col("fetched_at") < ntz_literal(as_of - max_age))
    found = late.groupBy("location").agg(F.count(F.lit(1)).alias("overdue"), F.min("fetched_at").alias("oldest_fetched_at"))
    age = seconds_between(ntz_micros(ntz_literal(as_of)), ntz_micros("oldest_fetched_at")) / 60
    return found.withColumn("oldest_age_min", age)


def poll_gaps(locations: DataFrame, raw: DataFrame) -> DataFrame:
    """Longest runs of clock hours without a stored poll, per listed location,
    between the first and the last hour of the whole raw table.

    Polls are reduced to distinct hours first, so what is sorted per location
    grows with the time span only.
    """
    hours = raw.select("location", hour_floor("fetched_at").alias("hour")).distinct()
    period = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    hour = dt.timedelta(hours=1)
    first, last = period["first"] or dt.datetime(1970, 1, 2), period["last"] or dt.datetime(1970, 1, 1)
    borders = F.explode(F.array(ntz_literal(first - hour), ntz_literal(last + hour)))
    keys = location_source(locations)
    marks = hours.join(keys, "location", "left_semi").unionByName(keys.select("location", borders.alias("hour")))
    following = F.lead("hour").over(Window.partitionBy("location").orderBy("hour"))
    missed = ((ntz_micros("next") - ntz_micros("hour")) / 3_600_000_000).cast("long") - 1
    found = marks.withColumn("next", following).withColumn("missed_hours", missed).where("missed_hours > 0")
    return found.select(
        "location", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("first_missed"),
        (F.col("next") - F.expr("INTERVAL 1 HOUR")).alias("last_missed"), "missed_hours",
    )


def daily_operations_report(locations: DataFrame, responses: DataFrame, raw: DataFrame, clean: DataFrame,
                            snapshots: DataFrame) -> DataFrame:
    """One row per calendar day between the first and the last trace of any
    activity: polls, failed polls, rows stored, cleaned and still pending,
    listed locations without a stored row, and snapshots by window end.

    Every table is reduced to days before it is joined; the only large
    shuffle looks up raw ids in the clean table.
    """
    counted = lambda condition: F.count(F.when(condition, 1))
    polls = responses.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"), counted(~passed()).alias("failed_polls"))

    fetched = F.to_date("fetched_at").alias("day")
    ids = raw.where("id is not null").groupBy("id", fetched).agg(F.count("processed_at").alias("markers"))
    known = clean.select(F.col("raw_id").alias("id"), F.lit(True).alias("is_clean")).distinct()
    stored = ids.join(known, "id", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("stored"), F.count("is_clean").alias("cleaned"),
        counted(F.col("is_clean").isNull() & (F.col("markers") == 0)).alias("pending"))

    keys = location_source(locations).where("location is not null")
    heard = raw.select("location", fetched).distinct().join(keys, "location", "left_semi").groupBy("day").agg(
        F.count(F.lit(1)).alias("heard"))
    ends = snapshots.groupBy(F.to_date(instant_to_utc_wall("window_end")).alias("day")).agg(F.count(F.lit(1)).alias("snapshots"))

    active = polls.select("day").unionByName(raw.select(fetched)).unionByName(ends.select("day"))
    span = active.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    report = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    for part in (polls, stored, heard, ends):
        report = report.join(part, "day", "left")
    return report.fillna(0).select("day", "polls", "failed_polls", "stored", "cleaned", "pending",
                                   (F.lit(keys.count()) - F.col("heard")).alias("silent_locations"), "snapshots")


def processing_delay_stats(clean: DataFrame) -> DataFrame:
    """Seconds from fetch (read as UTC) to clean, per location."""
    delay = seconds_between(F.unix_micros("processed_at"), ntz_micros("fetched_at"))
    rows = clean.select("location", delay.alias("delay_s"))
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("delay_s").alias("min_delay_s"),
        F.avg("delay_s").alias("avg_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
    )


def event_time_lag(clean: DataFrame) -> DataFrame:
    """Hours by which event times trail poll times, per location."""
    obs = with_observed_at(clean).where(F.col("observed_at").isNotNull())
    lag = (ntz_micros("fetched_at") - ntz_micros("observed_at")).cast("double") / F.lit(3_600_000_000.0)
    rows = obs.select("location", lag.alias("lag_h"))
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("lag_h").alias("min_lag_h"),
        F.avg("lag_h").alias("avg_lag_h"),
        F.max("lag_h").alias("max_lag_h"),
    )


def ingest_cycle_timing(raw: DataFrame) -> DataFrame:
    """Per hourly poll cycle: rows stored, first and last store time, span
    and storing rate. Copies of one id count once."""
    ids = raw.select("id", "fetched_at").distinct()
    per_cycle = ids.groupBy(hour_floor("fetched_at").alias("cycle")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    span = seconds_between(ntz_micros("last_at"), ntz_micros("first_at"))
    return per_cycle.withColumn("span_s", span).withColumn(
        "rate", F.when(F.col("span_s") != 0, (F.col("rows") - 1) / F.col("span_s")))


def folded_condition() -> Column:
    """Condition text in lower case, with runs of white space collapsed."""
    return F.trim(F.regexp_replace(F.lower(F.col("condition")), r"\p{IsWhite_Space}+", " "))


def daily_weather_summary(clean: DataFrame) -> DataFrame:
    """Per location and day of event time: readings, temperature range, mean
    of hourly means, strongest gust and the most frequent condition.

    Readings are reduced to hours and condition texts in one shuffle, so a
    location with most of the rows is combined before it is moved.
    """
    obs = with_observed_at(clean).where(F.col("observed_at").isNotNull())
    parts = obs.groupBy("location", hour_floor("observed_at").alias("hour"), folded_condition().alias("condition")).agg(
        F.count(F.lit(1)).alias("n"), F.count("temp_f").alias("temps"), F.sum("temp_f").alias("total"), F.min("temp_f").alias("low"),
        F.max("temp_f").alias("high"), F.max("gust_mph").alias("gust"))
    day = F.to_date("hour").alias("day")
    hourly = parts.groupBy("location", "hour").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("temps")).alias("mean"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("gust").alias("gust"))
    daily = hourly.groupBy("location", day).agg(
        F.sum("n").alias("readings"), F.min("low").alias("low_temp_f"), F.max("high").alias("high_temp_f"),
        F.avg("mean").alias("avg_temp_f"), F.max("gust").alias("max_gust_mph"))
    texts = parts.groupBy("location", day, "condition").agg(F.sum("n").alias("n"))
    usual = texts.groupBy("location", "day").agg(F.min(F.struct(-F.col("n"), "condition"))["condition"].alias("condition"))
    return daily.join(usual, ["location", "day"])


def condition_vocabulary(clean: DataFrame) -> DataFrame:
    """Condition texts folded to lower case with runs of white space
    (Unicode spaces included) collapsed and trimmed: per folded text, the
    readings, the distinct spellings and the locations using it."""
    rows = clean.select("location", "condition", folded_condition().alias("folded"))
    return rows.groupBy("folded").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("condition").alias("spellings"),
        F.count_distinct("location").alias("locations"),
    )
