"""A plain-Python statement of the payload rules, used to check the Spark
implementation row by row: strict standard JSON, exactly one object, keys
matched case-sensitively, a repeated key keeping its last value."""

from __future__ import annotations

import json
import re

DOUBLES = ("temp_c", "temp_f", "wind_mph", "wind_kph", "feelslike_c", "feelslike_f", "windchill_c",
           "windchill_f", "heatindex_c", "heatindex_f", "dewpoint_c", "dewpoint_f", "uv", "gust_mph", "gust_kph")
FIELDS = ("last_updated", "temp_c", "temp_f", "condition", "wind_mph", "wind_kph", "humidity", "feelslike_c",
          "feelslike_f", "windchill_c", "windchill_f", "heatindex_c", "heatindex_f", "dewpoint_c", "dewpoint_f",
          "uv", "gust_mph", "gust_kph")
_TIME = re.compile(r"[0-9]{4}-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?")


class Num(str):
    """A JSON number, kept as written."""

    is_int = False


class Int(Num):
    is_int = True


def _reject_constant(name):
    raise ValueError(f"not standard JSON: {name}")


def parse(text):
    """The decoded object, or None when the body is not one JSON object."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_float=Num, parse_int=Int, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def event_time_ok(text) -> bool:
    import datetime as dt
    if not isinstance(text, str) or type(text) is not str:
        text = str(text) if isinstance(text, str) else None
    if text is None:
        return False
    m = _TIME.fullmatch(text)
    if not m:
        return False
    try:
        dt.datetime(int(text[:4]), int(m.group(1)), int(m.group(2)), int(m.group(3)), int(m.group(4)),
                    int(m.group(5) or 0))
    except ValueError:
        return False
    return True


def fields(text) -> dict:
    """The 18 typed fields, None where absent, null or mistyped."""
    obj = parse(text)
    out = dict.fromkeys(FIELDS)
    cur = obj.get("current") if obj is not None else None
    if not isinstance(cur, dict):
        return out
    lu = cur.get("last_updated")
    out["last_updated"] = str(lu) if isinstance(lu, str) else None
    cond = cur.get("condition")
    text_value = cond.get("text") if isinstance(cond, dict) else None
    out["condition"] = str(text_value) if isinstance(text_value, str) else None
    hum = cur.get("humidity")
    out["humidity"] = int(hum) if isinstance(hum, Int) and -2**31 <= int(hum) < 2**31 else None
    for name in DOUBLES:
        v = cur.get(name)
        out[name] = float(v) if isinstance(v, Num) else None
    return out


def errors(text) -> list[str]:
    """Failing field names in clean-column order, or ['payload']."""
    obj = parse(text)
    if obj is None or not isinstance(obj.get("current"), dict):
        return ["payload"]
    f = fields(text)
    bad = []
    for name in FIELDS:
        if name == "last_updated":
            if f[name] is None or not event_time_ok(f[name]):
                bad.append(name)
        elif f[name] is None:
            bad.append(name)
    return bad
