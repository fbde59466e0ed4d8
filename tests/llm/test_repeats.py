"""Repeated bytes against a search of every window, and suffix orders."""

import random

import numpy as np
import pytest

from stratus.llm.repeats import CROWDED, WINDOW, kept_bytes, remove_repeats, repeat_reach
from stratus.llm.suffixes import blind_trie_order, sort_suffixes


LEFT = WINDOW - WINDOW // 4


def plain_cuts(texts, window=WINDOW):
    """Which bytes of each text lie in a window that starts elsewhere too."""
    seen = {}
    raws = [(t or "").encode() for t in texts]
    for raw in raws:
        for i in range(len(raw) - window + 1):
            seen[raw[i : i + window]] = seen.get(raw[i : i + window], 0) + 1
    cuts = []
    for raw in raws:
        cut = [False] * len(raw)
        for i in range(len(raw) - window + 1):
            if seen[raw[i : i + window]] > 1:
                cut[i : i + window] = [True] * window
        cuts.append((raw, cut))
    return cuts


def corpus():
    rng = random.Random(11)

    def prose(n):
        return " ".join("".join(rng.choices("etaoinsrhé", k=rng.randint(2, 9))) for _ in range(n))

    shared = [prose(90), prose(66), prose(200)]
    texts = [None, "", "short", "a" * 399, "a" * 401, "ab" * 500, "\x00" * 450 + "x", "\x00" * 420]
    for i in range(60):
        parts = [prose(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 2)):
            passage = shared[i % 3]
            a = rng.randint(0, 40)
            parts += [passage[a : len(passage) - rng.randint(0, 40)], prose(rng.randint(0, 30))]
        texts.append("".join(parts))
    base = prose(300)
    for _ in range(15):
        at = rng.randrange(len(base))
        texts.append(base[:at] + "#" + base[at + 1 :])
    return texts + [texts[20], texts[20], prose(20000) + shared[0]]


@pytest.mark.parametrize("crowded", [CROWDED, 8, 0])
def test_every_repeated_byte_goes(spark, crowded):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, kept string, block int").repartition(5)
    got = {r.doc_id: r for r in kept_bytes(docs, crowded=crowded).collect()}
    assert len(got) == len(texts)
    for i, (raw, cut) in enumerate(plain_cuts(texts)):
        runs = sum(c and not before for c, before in zip(cut, [False, *cut]))
        assert (bytes(got[i].kept), got[i].n_removed, got[i].n_spans) == (bytes(b for b, c in zip(raw, cut) if not c), sum(cut), runs), i
    done = remove_repeats(docs, crowded=crowded)
    assert done.schema == docs.schema
    for r in done.collect():
        untouched = got[r.doc_id].n_removed == 0
        assert r.text == (texts[r.doc_id] if untouched else bytes(got[r.doc_id].kept).decode("utf-8", "ignore"))


def test_sorting_in_small_groups_changes_nothing():
    rng = np.random.default_rng(13)
    base = rng.integers(97, 100, (6, LEFT + WINDOW)).astype(np.uint8)
    texts = base[rng.integers(0, 6, 60)]
    texts[np.arange(60), rng.integers(0, LEFT + WINDOW, 60)] = 35
    left, right, many = np.full(60, LEFT), np.full(60, WINDOW), np.zeros(60, bool)
    whole = repeat_reach(texts.ravel(), left, right, many)
    small = repeat_reach(texts.ravel(), left, right, many, together=3)
    assert (whole[0] >= 0).any()
    assert all((a == b).all() for a, b in zip(whole, small))


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "abc " * 150), (1, "abc " * 150), (None, "x")], "doc_id long, text string")
    assert remove_repeats(docs.limit(0)).count() == 0
    assert sorted(r.text for r in remove_repeats(docs).collect()) == ["", "", "x"]


@pytest.mark.parametrize("letters", [1, 2, 200])
def test_suffix_order(letters):
    rng = np.random.default_rng(12)
    rows = rng.integers(0, letters, (300, 56)).astype(np.uint8)
    rows[::3, :45] = rows[0, :45]
    order, common = sort_suffixes(rows)
    texts = [r.tobytes() for r in rows]
    done = [texts[i] for i in order]
    assert done == sorted(texts) and sorted(order.tolist()) == list(range(300))
    for a, b, n in zip(done, done[1:], common[1:].tolist()):
        assert a[:n] == b[:n] and (n == 56 or a[n] != b[n])
    trie, _ = blind_trie_order(texts)
    assert [texts[i] for i in trie] == sorted(texts)


def test_shorter_repeats_of_enough_words(spark):
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeats(docs, window=140, min_words=50).collect()}
    some = 0
    for i, (raw, cut) in enumerate(plain_cuts(texts, 140)):
        borders = [j for j in range(len(cut) + 1) if (cut[j] if j < len(cut) else False) != (cut[j - 1] if j else False)]
        long_runs = [(a, b) for a, b in zip(borders[::2], borders[1::2]) if len(raw[a:b].split()) >= 50]
        some += len(long_runs)
        for a, b in reversed(long_runs):
            raw = raw[:a] + raw[b:]
        assert (got[i] or "") == raw.decode("utf-8", "ignore"), i
    assert some > 20
