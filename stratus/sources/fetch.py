"""Requesting current conditions for every key from the weather service.

Keys arrive as a DataFrame and are spread over ``partitions`` tasks; each
task makes one request per key through a transport, with optional pacing,
and yields Arrow batches of ``(location, fetched_at, status, payload,
error)``. A failing key is recorded with its status and error and never
stops the others. Spark may rerun a task, so callers write the result once
(for example as the poll-response table) before acting on it.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.schemas import FETCH_RESPONSES

# A transport takes a key and returns (status, body, error); status is None
# when no response came back.
Transport = Callable[[str], "tuple[int | None, str | None, str | None]"]


class HttpTransport:
    """GET ``<base_url>/v1/current.json?key=<api_key>&q=<location>&aqi=no``.

    The key is never part of a returned error text.
    """

    def __init__(self, base_url: str, api_key: str, timeout_s: float = 10.0):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.timeout_s = timeout_s

    def __call__(self, location: str):
        query = urllib.parse.urlencode({"key": self.api_key, "q": location, "aqi": "no"})
        url = f"{self.base_url}/v1/current.json?{query}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, body, f"HTTP {exc.code} {exc.reason} for q={location}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {str(exc).replace(self.api_key, '***')}"


class ReplayTransport:
    """Answers each key from captured ``(status, body, error)`` responses,
    for offline runs; unknown keys get a transport failure."""

    def __init__(self, answers: dict):
        self.answers = dict(answers)

    def __call__(self, location: str):
        return self.answers.get(location, (None, None, "ConnectError: no captured response"))


def _ship_with_tasks() -> None:
    """Send this module's code along with each task, so executors can run a
    poll without the package being installed on them."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _poll(transport: Transport, pace_s: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for location in batch["location"]:
                fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body, error = transport(location)
                except Exception as exc:
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                rows.append((location, fetched_at, status, body, error))
                if pace_s:
                    time.sleep(pace_s)
            out = pd.DataFrame(rows, columns=FETCH_RESPONSES.fieldNames())
            out["status"] = out["status"].astype("Int32")
            yield out
    return run


def fetch_payloads(keys: DataFrame, transport: Transport, partitions: int | None = None,
                   pace_s: float = 0.0) -> DataFrame:
    """One request per key; the request rate is bounded by ``partitions``
    concurrent tasks, each pausing ``pace_s`` seconds between requests."""
    _ship_with_tasks()
    spread = keys.select("location").repartition(partitions) if partitions else keys.select("location")
    return spread.mapInPandas(_poll(transport, pace_s), FETCH_RESPONSES)


def replay_latest(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest captured response of every key, for runs without a network:
    of several at one time, the highest status, then the smallest body. Keys
    that were never answered get a null status."""
    order = Window.partitionBy("location").orderBy(F.desc("fetched_at"), F.desc_nulls_last("status"), F.asc_nulls_last("payload"), F.asc_nulls_last("error"))
    latest = responses.withColumn("_place", F.row_number().over(order)).where("_place = 1")
    return keys.select("location").join(latest, "location", "left").select(*FETCH_RESPONSES.fieldNames())
