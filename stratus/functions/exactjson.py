"""Exact reading of the few payloads that Spark's JSON functions misjudge.

Repeated keys, text after the body and fields of a wrong type need the JSON tokens
themselves. Such payloads are read here one by one; all others arrive as nulls
and cost nothing.
"""

from __future__ import annotations

import json

import pandas as pd

from stratus.schemas import PAYLOAD_FIELDS, PLACE_FIELDS


class _Written(str):
    """A number as it is written; the type tells whole numbers apart."""


class _Whole(_Written):
    pass


def _no_constant(name: str):
    raise ValueError(name)


def _decode(payload: str):
    try:
        return json.loads(payload, parse_int=_Whole, parse_float=_Written, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None


def _text(value) -> str | None:
    """A string, or a number as it is written."""
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


def _double(value) -> float | None:
    return float(value) if isinstance(value, _Written) else None


def _int(value) -> int | None:
    return int(value) if isinstance(value, _Whole) and len(value) < 12 and -(2**31) <= int(value) < 2**31 else None


def _current(found: dict) -> dict:
    condition = found.get("condition")
    text = {"condition": {"text": _text(condition.get("text")) if isinstance(condition, dict) else None}, "last_updated": _text(found.get("last_updated"))}
    return {n: _double(found.get(n)) for n in PAYLOAD_FIELDS} | {"humidity": _int(found.get("humidity"))} | text


def _place(found: dict) -> dict:
    texts = {n: None if isinstance(found.get(n), _Written) else _text(found.get(n)) for n in PLACE_FIELDS}
    return texts | {n: _double(found.get(n)) for n in ("lat", "lon")}


def _rewritten(payloads: pd.Series, section: str, pick) -> pd.Series:
    """Each payload as plain JSON: ``ok`` (one object that holds the section) and
    what ``pick`` finds there; null where there is no payload."""

    def rewrite(payload: str) -> str:
        body = _decode(payload)
        found = body.get(section) if isinstance(body, dict) else None
        return json.dumps({"ok": True, "found": pick(found)} if isinstance(found, dict) else {"ok": False})

    return payloads.dropna().map(rewrite).reindex(payloads.index)


def read_current(payloads: pd.Series) -> pd.Series:
    return _rewritten(payloads, "current", _current)


def read_place(payloads: pd.Series) -> pd.Series:
    return _rewritten(payloads, "location", _place)


def value_types(payload: str) -> set[tuple[str, str]]:
    """Path and type of every value inside a payload that is one object."""
    found: set[tuple[str, str]] = set()
    body = _decode(payload)
    rest = [("", body)] if isinstance(body, dict) else []
    while rest:
        path, value = rest.pop()
        if isinstance(value, dict):
            inside = [(f"{path}.{key}" if path else key, member) for key, member in value.items()]
        else:
            inside = [(f"{path}[]", member) for member in value]
        for place, member in inside:
            found.add((place, _type_name(member)))
            if isinstance(member, (dict, list)):
                rest.append((place, member))
    return found


def _type_name(value) -> str:
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", _Whole: "integer", _Written: "number"}
    return names[type(value)]
