"""Strict reading of provider payloads.

Spark's JSON reader stops after the first complete value. Every payload is
therefore parsed inside a wrapper object whose last field is the payload's own
hash, which only comes back when the whole body was consumed, and counted as an
element of an array, which fails on further members.

The reader also keeps an earlier value when a repeated key ends with one of
another type. Then, as with any value of a wrong type, it reports the record as
corrupt. Those payloads, and the ones whose text fields look like another type,
are read exactly by ``exactjson``; they are few, and no other payload leaves the
JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.exactjson import read_current, read_place
from stratus.functions.timefns import event_time
from stratus.schemas import PAYLOAD_FIELDS, PLACE_FIELDS

# Standard JSON only: no single quotes, no NaN or Infinity tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

_CURRENT_FIELDS = ", ".join(
    "condition: struct<text: string>" if n == "condition"
    else f"{n}: string" if n == "last_updated"
    else f"{n}: int" if n == "humidity"
    else f"{n}: double"
    for n in PAYLOAD_FIELDS
)
_PLACE_FIELDS = ", ".join(f"{n}: {'double' if n in ('lat', 'lon') else 'string'}" for n in PLACE_FIELDS)

# JSON white space before the opening brace of an object body.
_OBJECT_START = r"\A[ \t\n\r]*\{"


def _sentinel(p: Column) -> Column:
    """The payload's own 64-bit hash, as text."""
    return F.xxhash64(p).cast("string")


def _parse(p: Column, body_ddl: str) -> Column:
    """Parse a payload once; returns ``struct<v: body, z: sentinel, bad>``,
    where ``bad`` is set when any value could not be read."""
    wrapped = F.concat(F.lit('{"v":'), p, F.lit(',"z":"'), _sentinel(p), F.lit('"}'))
    return F.from_json(wrapped, f"struct<v: {body_ddl}, z: string, bad: string>", STRICT_JSON | {"columnNameOfCorruptRecord": "bad"})


def _consumed(p: Column, parsed: Column) -> Column:
    return (parsed["z"] == _sentinel(p)) & p.rlike(_OBJECT_START)


def _alone(p: Column) -> Column:
    """False for a body with further values or members after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), p, F.lit("]"))) == 1, F.lit(False))


def is_single_object(payload) -> Column:
    """True when the body is exactly one JSON object (white space around it
    allowed); never null."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(_consumed(p, _parse(p, "string")) & _alone(p), F.lit(False))


def _looks_typed(text: Column) -> Column:
    """Whether a text may have been a number, boolean, array or object."""
    return F.coalesce(text.rlike(r"\A([-0-9{\[]|true\z|false\z)"), F.lit(False))


def _with_section(df: DataFrame, payload: str, section: str, ddl: str, values: Callable[[Column], dict[str, Column]],
                  may_be_odd: Callable[[Column], Column], exactly: Callable) -> DataFrame:
    """Add the ``values`` of one object in the payload, and ``_ok_body``: whether
    the payload is one object that holds it. Bodies that are not read whole, hold
    values of a wrong type or ``may_be_odd`` are read by ``exactly``."""
    p = F.col(payload)
    staged = df.withColumn("_parsed", _parse(p, f"struct<{section}: struct<{ddl}>>"))
    found = F.col("_parsed.v")[section]
    odd = p.isNotNull() & (F.col("_parsed.bad").isNotNull() | ~_alone(p) | may_be_odd(found))
    plain = F.coalesce(_consumed(p, F.col("_parsed")) & found.isNotNull(), F.lit(False))
    staged = staged.withColumns({"_odd": odd, "_plain": plain})
    exact = F.pandas_udf(exactly, "string")(F.when(F.col("_odd"), p))
    staged = staged.withColumn("_exact", F.from_json(exact, f"struct<ok: boolean, found: struct<{ddl}>>"))
    staged = staged.withColumn("_ok_body", F.when(F.col("_odd"), F.col("_exact.ok")).otherwise(F.col("_plain")))
    both = {name: F.when(F.col("_odd"), exactly_read).otherwise(value)
            for (name, value), exactly_read in zip(values(found).items(), values(F.col("_exact.found")).values())}
    return staged.withColumns({name: F.when(F.col("_ok_body"), value) for name, value in both.items()}).drop("_parsed", "_odd", "_plain", "_exact")


def with_payload_fields(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the 18 typed payload fields, null where absent, null, mistyped or
    when the body is not one JSON object, plus ``_ok_body`` (one object
    holding an object ``current``). The payload is parsed once per row."""

    def values(current: Column) -> dict[str, Column]:
        return {name: current["condition"]["text"] if name == "condition" else current[name] for name in PAYLOAD_FIELDS}

    def may_be_odd(current: Column) -> Column:
        return F.coalesce(~current["last_updated"].rlike(r"\A[0-9]{4}-"), F.lit(False)) | _looks_typed(current["condition"]["text"])

    return _with_section(df, payload, "current", _CURRENT_FIELDS, values, may_be_odd, read_current)


def with_place_fields(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add what the payload says about its place (``PLACE_FIELDS``), null where
    absent or of another type, plus ``_ok_body`` (one object holding an object
    ``location``)."""

    def may_be_odd(place: Column) -> Column:
        return reduce(or_, (_looks_typed(place[n]) for n in PLACE_FIELDS if n not in ("lat", "lon")))

    return _with_section(df, payload, "location", _PLACE_FIELDS, lambda place: {n: place[n] for n in PLACE_FIELDS}, may_be_odd, read_place)


def required_field_errors() -> Column:
    """Over ``with_payload_fields`` output: names of failing fields in clean-column order, or ['payload'] when the
    body is not one JSON object with an object ``current``. Empty when the
    payload can become a clean row."""
    checks = []
    for name in PAYLOAD_FIELDS:
        if name == "last_updated":
            bad = event_time(F.col(name)).isNull()
        else:
            bad = F.col(name).isNull()
        checks.append(F.when(bad, F.lit(name)))
    return F.when(~F.col("_ok_body"), F.array(F.lit("payload"))).otherwise(F.array_compact(F.array(*checks)))
