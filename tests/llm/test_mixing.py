"""Mixes: exact targets, whole copies near them, the same on every run."""

import random
from collections import defaultdict

import pytest

from stratus.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes, weights, most=3):
    """Share the total by weight; sources above ``most`` times their size stop there."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        share = rest / (sum(weight[s] for s in order if s not in full) or 1)
        above = {s for s in order if s not in full and share * weight[s] > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in full else share * weight[s] for s in order}
        full |= above


def corpus(spark):
    dice = random.Random(3)
    rows = [(i, "w " * dice.choice([1, 5, 40, 300]), dice.choice(["a", "b", "b", "b", "é", None]), "clash") for i in range(1500)]
    rows += [(7000, "tiny source", "z", ""), (7001, None, "a", ""), (7002, " \n", "only blanks", ""), (None, "no id", "a", "")]
    rows += [(8000, "the same row", "b", "")] * 200
    return rows, spark.createDataFrame(rows, SCHEMA)


def by_source(got):
    found = defaultdict(list)
    for r in got:
        found[r.source].append(r)
    return found


@pytest.mark.parametrize("fan_in", [4, 64])
def test_every_source_comes_near_its_exact_target(spark, fan_in):
    rows, docs = corpus(spark)
    got = mix_sources(docs, (1, 2, 3), fan_in=fan_in).collect()
    assert sorted(((r.doc_id is None, r.doc_id or 0), r["size"]) for r in got) == sorted(((i is None, i or 0), len((t or "").split())) for i, t, *_ in rows)
    sizes = {s: sum(r["size"] for r in part) for s, part in by_source(got).items()}
    targets = plain_targets(sizes, (1, 2, 3))
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, part in by_source(got).items():
        assert {r.source_size for r in part} == {sizes[source]}
        assert part[0].target == pytest.approx(targets[source])
        longest = max(r["size"] for r in part)
        assert abs(sum(r.copies * r["size"] for r in part) - targets[source]) <= longest / 2 + 1e-6
        due = targets[source] / sizes[source] if sizes[source] else 0
        assert all(r.copies in (int(due + 1e-9), int(due + 1 - 1e-9)) for r in part if r["size"])


def test_a_rerun_over_other_partitions_takes_the_same(spark):
    _, docs = corpus(spark)
    first, second = (mix_sources(d, (1, 5)).select("doc_id", "size", "copies") for d in (docs, docs.repartition(13)))
    assert first.exceptAll(second).count() == 0


def test_chances_follow_the_weights(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "a", "") for i in range(4000)] + [(i, "w", "b", "") for i in range(9000, 9100)], SCHEMA)
    got = [r for r in mix_sources(docs, (1, 0)).collect() if r.source == "a"]
    by_size = defaultdict(list)
    for r in got:
        by_size[r["size"]].append(r.copies)
    due = got[0].target / got[0].source_size
    assert all(sum(copies) / len(copies) == pytest.approx(due, abs=0.06) for copies in by_size.values())


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), (1,)).collect() == []
