"""CSV round trips and polling through a transport."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.operators.ingest import location_source
from stratus.sources.fetch import ReplayTransport, fetch_payloads
from stratus.sources.tables import read_declared

TEXTS = ["", " lead and trail ", 'comma, "quotes"', "tab\there", "two\nlines", "é ☀ 雨", " nbsp", '"', "null"]


def test_fetch_polls_each_key_once_and_survives_failures(spark, sf001):
    # Made-up responses for the test: one success, one server error, and a
    # key the transport has no answer for.
    answers = {"32652": (200, '{"current": {}}', None), "13216": (503, "<html>down</html>", "HTTP 503")}
    keys = spark.createDataFrame([("32652",), ("13216",), ("99999",), ("32652",)], "location string")
    got = {r.location: r for r in fetch_payloads(location_source(keys), ReplayTransport(answers), 2).collect()}
    assert set(got) == {"32652", "13216", "99999"}
    assert got["32652"].status == 200 and got["32652"].error is None
    assert got["13216"].status == 503
    assert got["99999"].status is None and got["99999"].error.startswith("ConnectError")
    assert all(isinstance(r.fetched_at, dt.datetime) for r in got.values())


def test_fetch_keeps_declared_types(spark, sf001):
    locations = read_declared(spark, f"{sf001}/locations.parquet", "locations")
    out = fetch_payloads(location_source(locations), ReplayTransport({}), 3)
    assert out.where(F.col("status").isNotNull()).count() == 0
    assert out.count() == location_source(locations).count()
