"""Deterministic surrogate ids.

An id is the md5 of a table tag and the row's natural key joined by ':',
written as lower-case hex in the 8-4-4-4-12 layout of a UUID. Reruns and
independent checks therefore agree on ids, and an anti-join on the id is
enough to make every append idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.timefns import format_micros, instant_to_utc_wall

RAW_TAG = "raw"
CLEAN_TAG = "clean"
SNAPSHOT_TAG = "agg"


def uuid_layout(hex32: Column) -> Column:
    """Insert hyphens after hex characters 8, 12, 16 and 20."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def natural_id(tag: str, *parts: Column) -> Column:
    """md5 of ``tag:part1:part2...`` laid out as a UUID."""
    return uuid_layout(F.md5(F.concat_ws(":", F.lit(tag), *parts)))


def raw_id(location="location", fetched_at="fetched_at") -> Column:
    """Id of a raw row: its location and zoneless fetch time."""
    loc = F.col(location) if isinstance(location, str) else location
    return natural_id(RAW_TAG, loc, format_micros(fetched_at))


def clean_id(raw_id_col="raw_id") -> Column:
    """Id of a clean row: the raw row it came from."""
    rid = F.col(raw_id_col) if isinstance(raw_id_col, str) else raw_id_col
    return natural_id(CLEAN_TAG, rid)


def snapshot_id(location="location", window_end="window_end") -> Column:
    """Id of a snapshot: location and window end (an instant, on the UTC clock)."""
    loc = F.col(location) if isinstance(location, str) else location
    return natural_id(SNAPSHOT_TAG, loc, format_micros(instant_to_utc_wall(window_end)))
