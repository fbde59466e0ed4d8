"""From poll responses to raw rows.

A poll attempt passes when its HTTP status is 2xx; a missing status is a
failure. Passing responses become raw rows with a deterministic id, so the
same response stored twice is one row and an append can skip what is
already there. Failures are kept per location with credentials removed,
so one failing key never hides behind, or stops, the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.ids import raw_id
from stratus.functions.text import key_text, location_code, redact_key_params


def location_source(locations: DataFrame) -> DataFrame:
    """Each key once, compared as exact text, so it is polled once per cycle."""
    return locations.select("location").distinct()


def key_to_string(locations: DataFrame) -> DataFrame:
    """Each key with its integer value and canonical integer text."""
    keys = location_source(locations).withColumn("location_code", location_code("location"))
    return keys.withColumn("location_text", key_text(F.col("location_code")))


def passed(status: str = "status") -> Column:
    """True exactly when the status is 200 to 299; never null."""
    return F.coalesce(F.col(status).between(200, 299), F.lit(False))


def status_gate(responses: DataFrame) -> DataFrame:
    """Every attempt with whether it may reach the raw table."""
    return responses.select("location", "fetched_at", "status", passed().alias("passed"))


def failed_attempts(responses: DataFrame) -> DataFrame:
    """Failed attempts, repeats kept, with credentials removed from errors."""
    return responses.where(~passed()).select(
        "location", "fetched_at", "status", redact_key_params("error").alias("error"))


def unusable_attempts(responses: DataFrame) -> DataFrame:
    """Failed attempts, and successful ones without a body."""
    empty = responses.where(passed() & F.col("payload").isNull())
    return failed_attempts(responses).unionByName(empty.select(
        "location", "fetched_at", "status", F.coalesce(redact_key_params("error"), F.lit("no body")).alias("error")))


def fetch_failure_summary(responses: DataFrame) -> DataFrame:
    """Failed attempts per location and status (null status its own group)."""
    return responses.where(~passed()).groupBy("location", "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def raw_rows(responses: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Raw rows for passing responses, one per (location, fetched_at).

    With ``locations`` only listed keys count (exact text). An attempt
    logged twice gives one row; if the copies disagree, the smallest body is
    kept so reruns agree. Bodies are stored unchanged, even when not JSON.
    """
    ok = responses.where(passed())
    if locations is not None:
        ok = ok.join(location_source(locations), "location", "left_semi")
    one = ok.groupBy("location", "fetched_at").agg(F.min("payload").alias("payload"))
    return one.select(
        raw_id("location", "fetched_at").alias("id"), "location", "fetched_at",
        F.lit(None).cast("timestamp").alias("processed_at"), "payload",
    )


def new_raw_rows(candidates: DataFrame, raw: DataFrame, fetch_dates=None) -> DataFrame:
    """Candidates whose id is not stored yet.

    An id fixes its fetch time, so with ``fetch_dates`` (the candidates'
    dates) only those partitions of a stored table partitioned by
    ``fetch_date`` are read, instead of every id ever stored.
    """
    if fetch_dates is not None and "fetch_date" in raw.columns:
        raw = raw.where(F.col("fetch_date").isin(list(fetch_dates)))
    return candidates.join(raw.select("id"), "id", "left_anti")
