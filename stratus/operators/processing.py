"""Turning raw payloads into typed clean rows, or into rejects with reasons.

A clean row copies 18 fields out of the payload's ``current`` object with
no conversion. Each payload is parsed once, strictly, and split: a payload
with every field present and well typed becomes a clean row; anything else
becomes a reject naming every failing field, so a bad payload never blocks
the rest of the queue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.ids import clean_id
from stratus.functions.jsonfns import is_single_object, required_field_errors, with_payload_fields
from stratus.functions.timefns import as_utc, event_time, instant_literal
from stratus.operators.incremental import distinct_raw
from stratus.schemas import CLEAN_COLUMNS, PAYLOAD_FIELDS


def _one_per_id(rows: DataFrame) -> DataFrame:
    """Keep one row per id from rows carrying ``processed_at``, ``_hash``
    (of the payload), ``location`` and ``fetched_at``: the marked copy, then
    the earliest marker, then the smaller payload hash."""
    first = Window.partitionBy("id").orderBy(
        F.col("processed_at").isNull(), F.col("processed_at"), F.col("_hash"), F.col("location"), F.col("fetched_at"))
    ranked = rows.withColumn("_copy", F.row_number().over(first))
    return ranked.where(F.col("_copy") == 1).drop("_copy", "_hash", "processed_at")


def parsed_rows(raw: DataFrame) -> DataFrame:
    """Every stored raw row parsed, then one row per id: ``id``,
    ``location``, ``fetched_at``, the 18 fields, ``_ok_body`` and
    ``errors``. Parsing happens before the shuffle, so only parsed fields
    move, never the payload text. Copies of an id are identical as stored;
    should they differ, ``_one_per_id`` picks one deterministically."""
    rows = raw.select("id", "location", "fetched_at", "processed_at", "payload", F.xxhash64("payload").alias("_hash"))
    return _one_per_id(with_payload_fields(rows).withColumn("errors", required_field_errors()).drop("payload"))


def flatten_payload(raw: DataFrame) -> DataFrame:
    """One row per raw id: id, location, fetched_at and the 18 typed fields,
    null where a field is absent, null or mistyped, all null when the body
    is not one JSON object."""
    return parsed_rows(raw).select("id", "location", "fetched_at", *PAYLOAD_FIELDS)


def required_fields(raw: DataFrame) -> DataFrame:
    """One row per raw id with the list of failing fields (empty when the
    payload can become a clean row)."""
    return parsed_rows(raw).select("id", "errors")


def carry_lineage(raw: DataFrame, as_of) -> DataFrame:
    """Lineage columns of rows being cleaned, stamped with the run time."""
    rows = distinct_raw(raw, ("id", "location", "fetched_at"))
    return rows.select(
        F.col("id").alias("raw_id"), "location", "fetched_at",
        instant_literal(as_utc(as_of)).alias("processed_at"),
    )


def validate(pending: DataFrame) -> DataFrame:
    """Pending raw rows with typed fields and ``errors``; the payload is kept
    only where it is needed, on rows that fail."""
    staged = with_payload_fields(pending).withColumn("errors", required_field_errors())
    return staged.select(
        "id", "location", "fetched_at", *PAYLOAD_FIELDS, "errors",
        F.when(F.size("errors") > 0, F.col("payload")).alias("payload"),
    )


def _stamp(value) -> Column:
    return value if isinstance(value, Column) else instant_literal(as_utc(value))


def clean_rows(validated: DataFrame, processed_at) -> DataFrame:
    """Clean rows (23 columns plus ``observed_at``) from validated rows.
    ``processed_at`` is a run time or a column."""
    stamp = _stamp(processed_at)
    ok = validated.where(F.size("errors") == 0)
    out = ok.select(
        clean_id("id").alias("id"), F.col("id").alias("raw_id"), "location", "fetched_at",
        stamp.alias("processed_at"), *PAYLOAD_FIELDS,
    )
    return out.select(*CLEAN_COLUMNS, event_time("last_updated").alias("observed_at"))


def reject_rows(validated: DataFrame, rejected_at) -> DataFrame:
    """Rejects with every failing field named."""
    stamp = _stamp(rejected_at)
    bad = validated.where(F.size("errors") > 0)
    return bad.select(F.col("id").alias("raw_id"), "location", "payload", "errors", stamp.alias("rejected_at"))


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejected raw ids per location and reason; an id with two reasons
    counts under each."""
    return rejects.select("location", "raw_id", F.explode("errors").alias("reason")).groupBy(
        "location", "reason").agg(F.count_distinct("raw_id").alias("rejected"))


def json_parse_failures(raw: DataFrame) -> DataFrame:
    """Raw rows whose body is not exactly one JSON object, kept for diagnosis.
    Only failing bodies travel through the shuffle."""
    rows = raw.select("id", "location", "fetched_at", "processed_at", "payload")
    bad = ~is_single_object("payload")
    slim = rows.withColumn("_bad", bad).select(
        "id", "location", "fetched_at", "processed_at", "_bad", F.xxhash64("payload").alias("_hash"),
        F.when(F.col("_bad"), F.col("payload")).alias("payload"))
    return _one_per_id(slim).where(F.col("_bad")).select("id", "payload")


def condition_text(raw: DataFrame) -> DataFrame:
    """``current.condition.text`` of each raw payload: strings as they are,
    numbers as written, null when any step is missing or not an object."""
    return parsed_rows(raw).select("id", F.col("condition").alias("condition_text"))


def current_summary(clean: DataFrame) -> DataFrame:
    """The four-field summary of each clean reading."""
    return clean.select("last_updated", "temp_c", "temp_f", "condition")
