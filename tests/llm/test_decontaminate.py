"""Automaton matches against a plain search for every window."""

import random
import re

from pyspark.sql import functions as F

from stratus.llm import decontaminate
from stratus.llm.decontaminate import ItemAutomaton, benchmark_matches, drop_contaminated, remove_benchmark_spans, words_of


def plain_hits(words, items, window):
    hit, found = set(), set()
    for item, item_words in items:
        size = min(window, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                found.add(item)
                hit |= set(range(i, i + size))
    return hit, found


def test_random_words_match_like_a_plain_search():
    rng = random.Random(1)
    for _ in range(400):
        letters = [b"a", b"b", b"c"][: rng.randint(1, 3)]
        items = [(n, rng.choices(letters, k=rng.randint(0, 9))) for n in range(rng.randint(0, 5))]
        words = rng.choices([*letters, b"z"], k=rng.randint(0, 25))
        window = rng.randint(1, 5)
        spans, found = ItemAutomaton(items, window).match(words)
        hit, expected = plain_hits(words, items, window)
        assert ({i for a, b in spans for i in range(a, b + 1)}, found) == (hit, expected)


def test_word_rule():
    text = "Ab-c1 É_é 漢字 x"
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert [w.decode() for w in words_of(text)] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def tables(spark):
    item = " ".join(f"q{i}" for i in range(20))
    docs = [(1, f"Start. {item} end", 7), (2, "clean words only " * 5, 7), (3, None, 7), (4, "", 7), (5, "x " * 2000 + item, None), (1, f"Start. {item} end", 7)]
    bench = [(10, item), (11, None), (12, "..."), (10, item), (13, "start q0")]
    return spark.createDataFrame(docs, "doc_id long, text string, items int"), spark.createDataFrame(bench, "item_id long, text string")


def test_contaminated_documents_go_and_clean_ones_stay(spark):
    docs, bench = tables(spark)
    assert sorted(r.doc_id for r in drop_contaminated(docs, bench).collect()) == [2, 3, 4, 5]
    cut = remove_benchmark_spans(docs, bench).collect()
    assert {r.text for r in cut if r.doc_id == 1} == {" end"}
    assert drop_contaminated(docs, bench.limit(0)).count() == 6
    assert drop_contaminated(docs.limit(0), bench).count() == 0


def test_blocks_of_items_add_up(spark, monkeypatch):
    docs, bench = tables(spark)
    whole = docs.select(benchmark_matches(F.col("text"), bench)).collect()
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 1)
    assert docs.select(benchmark_matches(F.col("text"), bench)).collect() == whole
