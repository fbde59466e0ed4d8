"""Declared schemas of the stored tables.

Nothing is inferred: every read passes one of these, so keys stay text,
zoneless poll times stay ``TIMESTAMP_NTZ`` and markers stay instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 double measures copied from the payload's ``current`` object, in
# clean-table column order (humidity, an integer, sits between wind_kph and
# feelslike_c; see ``PAYLOAD_FIELDS``).
DOUBLE_FIELDS = (
    "temp_c", "temp_f", "wind_mph", "wind_kph", "feelslike_c", "feelslike_f",
    "windchill_c", "windchill_f", "heatindex_c", "heatindex_f", "dewpoint_c",
    "dewpoint_f", "uv", "gust_mph", "gust_kph",
)

# The 18 payload fields a clean row needs, in clean-table column order.
PAYLOAD_FIELDS = (
    "last_updated", "temp_c", "temp_f", "condition", "wind_mph", "wind_kph",
    "humidity", "feelslike_c", "feelslike_f", "windchill_c", "windchill_f",
    "heatindex_c", "heatindex_f", "dewpoint_c", "dewpoint_f", "uv", "gust_mph",
    "gust_kph",
)

# What a payload's ``location`` object says about the place.
PLACE_FIELDS = ("name", "region", "country", "lat", "lon", "tz_id")


def _field_type(name: str) -> T.DataType:
    if name in ("last_updated", "condition"):
        return T.StringType()
    if name == "humidity":
        return T.IntegerType()
    return T.DoubleType()


LOCATIONS = T.StructType([T.StructField("location", T.StringType())])

RAW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

CLEAN = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("raw_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
    + [T.StructField(n, _field_type(n)) for n in PAYLOAD_FIELDS]
)

CLEAN_COLUMNS = tuple(f.name for f in CLEAN.fields)

SNAPSHOT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_temp_f", T.DoubleType()),
    T.StructField("aggregated_at", T.TimestampType()),
])

FETCH_RESPONSES = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])

FETCH_FAILURES = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

REJECTS = T.StructType([
    T.StructField("raw_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("errors", T.ArrayType(T.StringType())),
    T.StructField("rejected_at", T.TimestampType()),
])

# Stored tables carry one derived partition column each.
PARTITION_COLUMN = {
    "raw_weather": "fetch_date",
    "clean_weather": "observed_date",
    "weather_3day_agg": "window_date",
    "fetch_failures": "fetch_date",
    "rejects": "rejected_date",
}

TABLE_SCHEMAS = {
    "locations": LOCATIONS,
    "raw_weather": RAW,
    "clean_weather": CLEAN,
    "weather_3day_agg": SNAPSHOT,
    "fetch_responses": FETCH_RESPONSES,
    "fetch_failures": FETCH_FAILURES,
    "rejects": REJECTS,
}
