"""SimHash groups against all-pairs comparison of plain-Python fingerprints."""

import random

import numpy as np
import xxhash

from stratus.llm.components import star_components
from stratus.llm.simhash import candidate_keys, drop_near_duplicates, simhash_groups


def plain_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def near_copies():
    """Made-up texts: three families of edited copies, odd texts, repeats."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(3):
        base = rng.choices(words, k=200)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(200)] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "one", "One", "one two", "a b c", "é è", rows[0], rows[0]]
    return list(enumerate(rows))


def test_groups_equal_all_pairs(spark):
    rows = near_copies()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fp string, key int")
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {i: (prints[i], expected[i]) for i in prints}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_any_two_flips_keep_a_common_key():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2**63, 300, dtype=np.uint64) * np.uint64(2) + rng.integers(0, 2, 300, dtype=np.uint64)
    flips = np.array([(1 << a) ^ (1 << b) for a, b in rng.integers(0, 64, (300, 2)).tolist()], np.uint64)
    for one, other in zip(candidate_keys(values), candidate_keys(values ^ flips)):
        assert set(one) & set(other)


def test_repeated_ids_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "x y z")], schema)
    groups = sorted((r.doc_id or 0, r.component_id) for r in simhash_groups(docs).collect())
    assert groups == [(0, 1), (1, 1), (1, 1), (2, 2)]
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(docs).collect()) == [1, 2]
    more = spark.createDataFrame([(1, "quite another text"), (None, "no id here"), (None, "no id here"), (None, "nor in this one")], schema)
    kept = sorted(r.text for r in drop_near_duplicates(docs.union(more)).collect())
    assert kept == ["a b c d", "no id here", "nor in this one", "quite another text", "x y z"]
    assert simhash_groups(docs.limit(0)).count() == 0


def test_long_chains_and_hubs_become_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in star_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
