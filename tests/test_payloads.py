"""Payload parsing and validation, against a plain-Python statement of the
rules, on hand-built bodies and on every raw row of the supplied tables."""

from __future__ import annotations

import json
import math

import pytest

from stratus.operators import processing
from stratus.sources.tables import read_declared
from tests import payload_rules as ref

# Made-up provider responses for the test.
GOOD = {"current": {"last_updated": "2026-04-18 10:15", "temp_c": 20.0, "temp_f": 68.0,
                    "condition": {"text": "Mist"}, "wind_mph": 5.0, "wind_kph": 8.0, "humidity": 72,
                    "feelslike_c": 20.5, "feelslike_f": 68.8, "windchill_c": 19.5, "windchill_f": 67.1,
                    "heatindex_c": 21.0, "heatindex_f": 69.9, "dewpoint_c": 14.8, "dewpoint_f": 58.6,
                    "uv": 2, "gust_mph": 9.0, "gust_kph": 14.5}}


def variant(**changes) -> str:
    body = json.loads(json.dumps(GOOD))
    for key, value in changes.items():
        if value is KeyError:
            body["current"].pop(key)
        else:
            body["current"][key] = value
    return json.dumps(body)


CASES = {
    "good": json.dumps(GOOD),
    "extra_keys": json.dumps({"location": {"name": "X"}, **GOOD, "more": [1, 2]}),
    "whole_number_double": variant(uv=3),
    "missing_temp_f": variant(temp_f=KeyError),
    "null_temp_c": variant(temp_c=None),
    "wrong_case": variant(temp_f=KeyError).replace('"current": {', '"current": {"Temp_F": 1.0, '),
    "string_number": variant(temp_f="68.0"),
    "humidity_float": variant(humidity=72.0),
    "humidity_string": variant(humidity="72"),
    "humidity_too_big": variant(humidity=2**31),
    "condition_string": variant(condition="Sunny"),
    "condition_number": variant(condition={"text": 5}),
    "condition_bool": variant(condition={"text": True}),
    "condition_object": variant(condition={"text": {"a": 1}}),
    "condition_unicode": variant(condition={"text": " Partly  cloudy "}),
    "bad_time": variant(last_updated="not a time"),
    "numeric_time": variant(last_updated=2026),
    "time_with_seconds": variant(last_updated="2026-04-18 9:15:30"),
    "repeated_key": json.dumps(GOOD).replace('"temp_f": 68.0', '"temp_f": "x", "temp_f": 70.5'),
    "repeated_current": json.dumps(GOOD)[:-1] + ', "current": {"temp_f": 1}}',
    "member_after_object": json.dumps(GOOD) + ', "x": 1',
    "array_closed_early": json.dumps(GOOD) + "],[" + json.dumps(GOOD),
    "last_value_mistyped": json.dumps(GOOD).replace('"temp_f": 68.0', '"temp_f": 68.0, "temp_f": "x"'),
    "last_current_is_number": json.dumps(GOOD)[:-1] + ', "current": 5}',
    "last_condition_is_text": json.dumps(GOOD).replace('"condition": {"text": "Mist"}', '"condition": {"text": "Mist"}, "condition": "Sunny"'),
    "time_is_true": variant(last_updated=True),
    "time_is_object": variant(last_updated={"a": 1}),
    "number_as_written": variant(condition={"text": 1.5}).replace("1.5}", "1.50}"),
    "not_json": "{bad",
    "empty": "",
    "null_body": "null",
    "html": "<html><body>502</body></html>",
    "cut_off": json.dumps(GOOD)[:80],
    "trailing_junk": json.dumps(GOOD) + " junk",
    "two_objects": json.dumps(GOOD) + json.dumps(GOOD),
    "forged_tail": json.dumps(GOOD) + ', "z": "abc"}',
    "white_space": " \t\n" + json.dumps(GOOD) + "\r\n ",
    "unicode_space_before": " " + json.dumps(GOOD),
    "array_body": json.dumps([GOOD]),
    "current_not_object": json.dumps({"current": 5}),
    "nan_token": json.dumps(GOOD).replace("68.0", "NaN"),
    "single_quotes": json.dumps(GOOD).replace('"', "'"),
    "forged_member": json.dumps(GOOD) + '],"v":[' + json.dumps(GOOD),
    "huge_number": variant(gust_kph=1e308).replace("1e+308", "1e400"),
}


@pytest.fixture(scope="module")
def raw_cases(spark):
    rows = [(name, "32652", None, None, body) for name, body in CASES.items()]
    return spark.createDataFrame(rows, "id string, location string, fetched_at timestamp_ntz, "
                                       "processed_at timestamp, payload string")


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def test_fields_follow_the_rules(raw_cases):
    got = {r.id: r.asDict() for r in processing.flatten_payload(raw_cases).collect()}
    for name, body in CASES.items():
        want = ref.fields(body)
        assert all(_same(want[k], got[name][k]) for k in ref.FIELDS), (name, want, got[name])


def test_errors_follow_the_rules(raw_cases):
    got = {r.id: list(r.errors) for r in processing.required_fields(raw_cases).collect()}
    for name, body in CASES.items():
        assert got[name] == ref.errors(body), name
    assert got["good"] == [] and got["extra_keys"] == [] and got["repeated_key"] == []
    assert got["missing_temp_f"] == ["temp_f"] and got["wrong_case"] == ["temp_f"]
    assert got["trailing_junk"] == ["payload"] and got["forged_tail"] == ["payload"]
    assert got["condition_bool"] == ["condition"]


def test_json_failures_and_condition_text(raw_cases):
    bad = {r.id for r in processing.json_parse_failures(raw_cases).collect()}
    assert bad == {n for n, b in CASES.items() if ref.parse(b) is None}
    text = {r.id: r.condition_text for r in processing.condition_text(raw_cases).collect()}
    assert text["condition_number"] == "5"
    assert text["condition_unicode"] == " Partly  cloudy "
    assert text["condition_object"] is None and text["two_objects"] is None


def test_every_stored_payload_follows_the_rules(spark, table_dirs):
    for data_dir in table_dirs:
        raw = read_declared(spark, f"{data_dir}/raw_weather.parquet", "raw_weather")
        bodies = {r.id: r.payload for r in raw.select("id", "payload").collect()}
        flat = {r.id: r.asDict() for r in processing.flatten_payload(raw).collect()}
        errs = {r.id: list(r.errors) for r in processing.required_fields(raw).collect()}
        assert set(flat) == set(bodies)
        for rid, body in bodies.items():
            want = ref.fields(body)
            assert all(_same(want[k], flat[rid][k]) for k in ref.FIELDS), rid
            assert errs[rid] == ref.errors(body), rid


def test_fields_do_not_depend_on_partial_results(spark, raw_cases):
    """Spark may drop a whole record for one field of a wrong type."""
    spark.conf.set("spark.sql.json.enablePartialResults", "false")
    try:
        test_fields_follow_the_rules(raw_cases)
        test_errors_follow_the_rules(raw_cases)
    finally:
        spark.conf.set("spark.sql.json.enablePartialResults", "true")
