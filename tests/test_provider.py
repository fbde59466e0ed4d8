"""Places and payload shapes against plain-Python readings of every payload."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from itertools import groupby

from stratus.operators import provider
from stratus.schemas import RAW
from stratus.sources.tables import read_declared

FIELDS = ("name", "region", "country", "lat", "lon", "tz_id")


def body_of(payload):
    def refuse(name):
        raise ValueError(name)

    try:
        body = json.loads(payload, parse_constant=refuse)
    except (ValueError, TypeError):
        return None
    return body if isinstance(body, dict) else None


def place_of(body):
    place = body["location"]
    is_number = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
    return tuple(
        (float(v) if is_number(v) else None) if n in ("lat", "lon") else (v if isinstance(v, str) else None)
        for n, v in ((n, place.get(n)) for n in FIELDS)
    )


def plain_directory(rows):
    known = {r.id: r for r in rows if isinstance((body_of(r.payload) or {}).get("location"), dict)}
    by_key = defaultdict(list)
    for r in sorted(known.values(), key=lambda r: (r.fetched_at, r.id)):
        by_key[r.location].append((place_of(body_of(r.payload)), r.fetched_at))
    found = set()
    for key, seen in by_key.items():
        for number, (place, polls) in enumerate(groupby(seen, key=lambda s: s[0]), 1):
            times = [t for _, t in polls]
            found.add((key, number, times[0], times[-1], len(times), *place))
    return found


def plain_shapes(rows):
    def walk(value, path):
        pairs = ((f"{path}.{k}" if path else k, v) for k, v in value.items()) if isinstance(value, dict) else ((path + "[]", v) for v in value)
        for place, v in pairs:
            kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}[type(v)]
            yield place, kind
            if isinstance(v, (dict, list)):
                yield from walk(v, place)

    seen = defaultdict(list)
    for r in {r.id: r for r in rows}.values():
        for key in set(walk(body_of(r.payload) or {}, "")):
            seen[key].append(r.fetched_at)
    return {(*key, len(times), min(times), max(times)) for key, times in seen.items()}


def test_every_stored_payload(spark, table_dirs):
    for data_dir in table_dirs:
        raw = read_declared(spark, f"{data_dir}/raw_weather.parquet", "raw_weather")
        rows = raw.collect()
        got = provider.location_directory(raw).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_directory(rows)
        assert set(map(tuple, provider.payload_shape_report(raw).collect())) == plain_shapes(rows)


def test_odd_bodies(spark):
    # Made-up provider responses for the test.
    bodies = [
        '{"location": {"name": "A", "lat": 1, "lon": 2.5}}', '{"location": {"name": "A", "lat": 1.0, "lon": 2.5}}', '{"location": {"name": 7, "lat": "1"}}',
        '{"location": {"name": "B", "name": "A", "lat": true, "lat": 1, "lon": 2.5}}', '{"location": {"Name": "A"}}', '{"location": []}', "", None,
        '{"location": {"name": "7", "region": "true"}, "list": [1, 2.0, [null], {"a.b": false}]}', '{"location": {}} x', '{"location": {}, "x": 1}',
    ]
    rows = [(f"{i:02}", "1000", dt.datetime(2025, 9, 1, i), None, body) for i, body in enumerate(bodies)]
    raw = spark.createDataFrame(rows + rows[:2], RAW)
    assert set(map(tuple, provider.location_directory(raw).collect())) == plain_directory(raw.collect())
    assert set(map(tuple, provider.payload_shape_report(raw).collect())) == plain_shapes(raw.collect())
