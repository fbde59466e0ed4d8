"""Fingerprints: equal texts, shared passages, odd texts, block borders."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stratus.llm import phrase_prints
from stratus.llm.phrase_prints import _parse, fingerprint, likeness, text_fingerprints


def prose(rng, n):
    return " ".join("".join(rng.choices("etaoinsrh", k=rng.randint(2, 9))) for _ in range(n))


def test_interior_phrases_do_not_depend_on_the_offset():
    rng = random.Random(4)
    passage = prose(rng, 300)
    names = []
    for lead in ("", "x", "another start "):
        x = np.frombuffer((lead + passage).encode(), np.uint8).astype(np.uint64) + np.uint64(1)
        owner = np.zeros(len(x), np.int64)
        for _ in range(3):
            x, owner = _parse(x, owner)
        names.append(set(x.tolist()))
    assert len(names[0] & names[1]) >= len(names[0]) - 4
    assert len(names[0] & names[2]) >= len(names[0]) - 4


def test_results_do_not_depend_on_the_block(monkeypatch):
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(0, 60)) for _ in range(60)] + [None, "", "a", "aa", "a" * 5000, "ab" * 3000, "漢字" * 40]
    column = pa.array(["unused", *texts]).slice(1)
    together = text_fingerprints(column)
    monkeypatch.setattr(phrase_prints, "CHUNK_BYTES", 1)
    assert text_fingerprints(column) == together
    assert len(set(together)) == len({t or "" for t in texts})


def test_likeness(spark):
    rng = random.Random(6)
    base = prose(rng, 500)
    rows = [(base, base), (base, base[: len(base) * 2 // 3] + prose(rng, 170)), (base, prose(rng, 500)), ("", None), ("", base)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert got[0] == 1 and 0.3 < got[1] < 0.7 and got[2] < 0.05 and got[3:] == [1, 0]
    assert spark.createDataFrame([], "a string").select(fingerprint(F.col("a"))).count() == 0
