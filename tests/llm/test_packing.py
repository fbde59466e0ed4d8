"""Packing: an exact round trip, tight sequences and the cheapest length."""

import random
from collections import defaultdict

from stratus.llm import packing
from stratus.llm.packing import pack, pack_documents


def test_pack_places_every_piece_once_and_shrinks():
    rng = random.Random(7)
    sizes = [rng.randint(1, 800) for _ in range(3000)]
    done = pack(sizes, (128, 256, 800))
    assert sorted(i for _, c in done for i in c) == list(range(3000))
    for length, members in done:
        used = sum(sizes[i] for i in members)
        assert used <= length and not any(used <= smaller < length for smaller in (128, 256, 800))
    assert sum(sizes) / sum(length for length, _ in done) > 0.98


def test_pack_opens_the_length_with_the_least_cost():
    assert pack([100], (128, 1024)) == [(128, [0])]
    assert sorted(pack([100, 28], (128, 1024))[0][1]) == [0, 1]
    assert pack([]) == []


def test_texts_come_back_whole(spark, monkeypatch):
    texts = ["", None, "short", "漢字😀" * 700, "x" * 64, "x" * 63, "same", "same"] + ["w" * (i % 90) for i in range(300)]
    docs = spark.createDataFrame([(i if i != 5 else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    monkeypatch.setattr(packing, "BLOCK_PIECES", 50)
    rows = pack_documents(docs, (16, 64)).collect()
    pieces = defaultdict(dict)
    for r in rows:
        assert r.n_tokens == sum(len(t.encode()) + 1 for t in r.texts) <= r.length
        for doc_id, start, text in zip(r.doc_ids, r.starts, r.texts):
            assert start not in pieces[doc_id]
            pieces[doc_id][start] = text
    back = {k: "".join(v[s] for s in sorted(v)) for k, v in pieces.items()}
    assert back == {(i if i != 5 else None): t or "" for i, t in enumerate(texts)}
    assert pack_documents(docs.limit(0)).count() == 0
