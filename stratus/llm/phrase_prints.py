"""Document fingerprints from locally consistent parsing.

A text is cut into phrases whose borders depend only on a few symbols around
them, so equal passages are cut alike wherever they stand. Each phrase gets a
name (a hash of its content), the names form a shorter sequence, and that
sequence is parsed again. Phrases grow about threefold per level.

Borders come from deterministic coin tossing. Runs of one symbol are first
joined, so neighbours differ. Every symbol is then replaced by the position
and value of the lowest bit in which it differs from its left neighbour; four
such rounds leave labels from 0 to 5, neighbours still different, and every
local minimum starts a phrase.

The fingerprint keeps 64 minima over the hashed names of phrases from level 3
up, about 27 bytes and longer. The share of equal minima estimates how much of
two texts agrees. Null and empty texts share one fingerprint; repeated texts
get equal ones; texts are parsed whole, whatever their length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from stratus.llm.blocks import text_bytes

FIRST_LEVEL = 3
BUCKETS = 64
EMPTY = 0xFFFF
CHUNK_BYTES = 1 << 18
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def _join_runs(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of one symbol in a text by a name of its own."""
    fresh = np.ones(len(names), bool)
    fresh[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(fresh)
    length = np.diff(at, append=len(names)).astype(np.uint64)
    joined = names[at]
    long = length > 1
    joined[long] = _mix(joined[long] + length[long] * MIX)
    return joined, owner[at]


def _toss(symbols: np.ndarray, first: np.ndarray, outside: int) -> np.ndarray:
    """Position and value of the lowest bit that differs from the left."""
    left = np.empty_like(symbols)
    left[1:] = symbols[:-1]
    left[first] = symbols[first] ^ symbols.dtype.type(outside)
    differ = symbols ^ left
    lowest = differ & (~differ + symbols.dtype.type(1))
    bit = np.bitwise_count(lowest - symbols.dtype.type(1))
    return (bit << 1 | ((symbols & lowest) != 0)).astype(np.uint8)


def _parse(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases and the texts they belong to."""
    names, owner = _join_runs(names, owner)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    labels = _toss(names, first, 1)
    for _ in range(3):
        labels = _toss(labels, first, 1)
    border = np.zeros(len(names), bool)
    border[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    border[first[1:] - 1] = False  # a text's last symbol has no right neighbour
    border[first] = True
    at = np.flatnonzero(border)
    inside = np.arange(len(names)) - np.repeat(at, np.diff(at, append=len(names)))
    weighted = _mix(names + (inside.astype(np.uint64) + np.uint64(1)) * MIX)
    return _mix(np.add.reduceat(weighted, at)), owner[at]


def _minima(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of bucket minima per text, given all texts' bytes in a row."""
    found = np.full(len(sizes) * BUCKETS, EMPTY, np.uint16)

    def keep(names: np.ndarray, owner: np.ndarray) -> None:
        hashed = _mix(names ^ MIX)
        value = np.minimum((hashed & np.uint64(0xFFFF)).astype(np.uint16), EMPTY - 1)
        np.minimum.at(found, owner * BUCKETS + (hashed >> np.uint64(58)).astype(np.int64), value)

    owner = np.repeat(np.arange(len(sizes)), sizes)
    names = data.astype(np.uint64) + np.uint64(1)
    level = 0
    while len(names):
        if level >= FIRST_LEVEL:
            keep(names, owner)
        alone = np.bincount(owner, minlength=len(sizes))[owner] == 1
        if level < FIRST_LEVEL:
            keep(names[alone], owner[alone])
        names, owner = names[~alone], owner[~alone]
        if len(names):
            names, owner = _parse(names, owner)
            level += 1
    return found.reshape(-1, BUCKETS)


def text_fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprints of 256 hex digits, four for each of the 64 minima."""
    data, borders = text_bytes(texts)
    out: list[str] = []
    while len(out) < len(texts):
        start = len(out)
        end = max(start + 1, int(np.searchsorted(borders, borders[start] + CHUNK_BYTES, side="right")) - 1)
        found = _minima(data[borders[start] : borders[end]], np.diff(borders[start : end + 1]))
        out += [row.astype(">u2").tobytes().hex() for row in found]
    return out


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(text_fingerprints(texts), pa.string())


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated share (0 to 1) of phrases that two fingerprints have in
    common; two empty texts are alike."""
    x, y = (np.frombuffer(bytes.fromhex("".join(side)), ">u2").reshape(-1, BUCKETS) for side in (a, b))
    used = ((x != EMPTY) | (y != EMPTY)).sum(axis=1)
    equal = ((x == y) & (x != EMPTY)).sum(axis=1)
    return pd.Series(np.where(used == 0, 1.0, equal / np.maximum(used, 1)))
