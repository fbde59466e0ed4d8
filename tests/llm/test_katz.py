"""Scores against a dictionary-based Katz model; exact normalisation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratus.llm import katz
from stratus.llm.katz import discount_power, katz_scores


def words_and_end(text):
    return (text or "").encode().lower().decode().split() + ["\n"]  # lower-cases A-Z only


class PlainModel:
    """The same model, written with dictionaries and recursion."""

    def __init__(self, texts):
        lines = [words_and_end(t) for t in texts]
        self.words = Counter(w for line in lines for w in line)
        self.pairs = Counter(p for line in lines for p in zip(["\n", *line], line))
        self.total = sum(self.words.values())
        found = Counter(self.pairs.values())
        self.power = discount_power([found[c] for c in range(1, 101)])

    def base(self, w):
        return (self.words[w] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))

    def seen(self, h, w):
        c = self.pairs[h, w]
        return (1 + 1 / c) ** self.power * c / self.words[h]

    def probability(self, h, w):
        if self.pairs[h, w]:
            return self.seen(h, w)
        after = [x for g, x in self.pairs if g == h]
        return (1 - sum(self.seen(h, x) for x in after)) / (1 - sum(self.base(x) for x in after)) * self.base(w)

    def score(self, text):
        line = words_and_end(text)
        return sum(math.log10(self.probability(h, w)) for h, w in zip(["\n", *line], line))


def corpus():
    rng = random.Random(13)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    return texts + [None, "", "unheard words only", texts[0], texts[0], "É é W1", "w1 " * 4000]


@pytest.mark.parametrize("block_bytes", [8 << 20, 500])
def test_scores_equal_the_plain_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(katz, "BLOCK_BYTES", block_bytes)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    got = {r.doc_id: r for r in katz_scores(docs, F.col("doc_id") % 4 != 1).collect()}
    model = PlainModel([t for i, t in enumerate(texts) if i % 4 != 1])
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        line = words_and_end(text)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 1, len(line), sum(model.words[w] > 0 for w in line), model.total)
        assert r.base_score == pytest.approx(sum(math.log10(model.base(w)) for w in line))
        assert r.score == pytest.approx(model.score(text))


def test_every_history_adds_up_to_one():
    model = PlainModel(corpus())
    unknown = "never seen"
    for history in ["\n", "w1", "w2", "w3", unknown]:
        assert sum(model.probability(history, w) for w in [*model.words, unknown]) == pytest.approx(1)


def test_no_rows_no_training_and_repeats(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert katz_scores(docs.limit(0), F.lit(True)).count() == 0
    assert {(r.n_known, r.train_tokens, r.score) for r in katz_scores(docs, F.lit(False)).collect()} == {(0, 0, 0.0)}
    assert sorted(r.n_tokens for r in katz_scores(docs, F.lit(True)).collect()) == [1, 3, 3]
