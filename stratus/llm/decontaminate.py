"""Finds benchmark passages inside documents with a suffix automaton.

All test items form one generalised suffix automaton over words. Streaming
a document through it yields, at every word, the longest run of words that
ends there and also occurs in an item. A run of ``window`` words is a hit,
and so is a whole item shorter than that.

A word is a run of digits, letters and non-ASCII characters, with A-Z
lower-cased. Rules for odd rows: a null or empty text has no words and is
clean; an item without words matches nothing; items that repeat an id count
once; repeated documents get equal results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW = 13
COVERAGE_LIMIT = 20  # contaminated when a 20th of the words are hit
BLOCK_WORDS = 200_000

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
MATCH_TYPE = "struct<n_words:long,spans:array<struct<first:int,last:int>>,items:array<long>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of the items, with the items of every window."""

    def __init__(self, items: Iterable[tuple[int | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.windows: dict[int, set] = {}
        self.short: dict[int, dict[int, set]] = {}
        for item, words in items:
            for state, size in self._ends(words):
                if len(words) < window:
                    self.short.setdefault(state, {}).setdefault(size, set()).add(item)
                else:
                    self.windows.setdefault(state, set()).add(item)

    def _copy(self, source: int, length: int) -> int:
        self.steps.append(dict(self.steps[source]))
        self.link.append(self.link[source])
        self.length.append(length)
        return len(self.length) - 1

    def _redirect(self, state: int, word: bytes, old: int, new: int) -> None:
        while state >= 0 and self.steps[state].get(word) == old:
            self.steps[state][word] = new
            state = self.link[state]

    def _split(self, state: int, word: bytes) -> int:
        """The state of the longest string at ``state`` followed by ``word``."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._copy(target, self.length[state] + 1)
        self.link[target] = clone
        self._redirect(state, word, target, clone)
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        self.steps.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        new = len(self.length) - 1
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _class_of(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _ends(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """The state of each window of an item, or of a short item whole."""
        size = min(len(words), self.window)
        state = 0
        for i, word in enumerate(words):
            state = self.steps[state][word]
            if i + 1 >= size:
                yield self._class_of(state, size), size

    def match(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged spans (first, last word) of all hits, and the items hit."""
        steps, link, length, window = self.steps, self.link, self.length, self.window
        root, short = steps[0], self.short
        spans: list[list[int]] = []
        found: set = set()
        state = run = 0
        for i, word in enumerate(words):
            if state:
                while state and word not in steps[state]:
                    state = link[state]
                    run = length[state]
            following = steps[state].get(word) if state else root.get(word)
            if following is None:
                continue
            state = following
            run += 1
            size = 0
            if run >= window:
                size = window
                found |= self.windows[self._class_of(state, window)]
            if short:
                above = state
                while above > 0:
                    for words_long, items in short.get(above, {}).items():
                        if words_long <= run:
                            size = max(size, words_long)
                            found |= items
                    above = link[above]
            if size:
                first = i - size + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, i])
        return spans, found


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _block_matcher(items: list[tuple[int | None, str]], window: int):
    """A UDF that adds the hits of one block of items to earlier hits."""
    built: list[ItemAutomaton] = []

    @F.pandas_udf(MATCH_TYPE)
    def match(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        if not built:
            built.append(ItemAutomaton([(item, words_of(text)) for item, text in items], window))
        rows = []
        for text, spans, known in zip(texts, before["spans"], before["items"]):
            words = words_of(text)
            new_spans, new_items = built[0].match(words)
            if len(spans):
                new_spans = _merged(new_spans + [[s["first"], s["last"]] for s in spans])
            merged = new_items | set(known)
            rows.append((len(words), [{"first": a, "last": b} for a, b in new_spans], sorted(merged, key=lambda x: (x is None, x))))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return match


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of bounded size, one block at a time."""
    block, size = [], 0
    for item, text in benchmark.select(id_col, text_col).toLocalIterator():
        block.append((item, text or ""))
        size += len(words_of(text))
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(text: Column, benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> Column:
    """A struct of a text's word count, hit spans and items found in it.

    Documents are never shuffled. A benchmark beyond ``BLOCK_WORDS`` words is
    matched block by block in the same pass, so no worker needs more memory.
    """
    found = F.from_json(F.lit('{"n_words":0,"spans":[],"items":[]}'), MATCH_TYPE)
    for block in _blocks(benchmark, id_col, text_col) if benchmark.take(1) else [[]]:
        found = _block_matcher(block, window)(text, found)
    return found


def _report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    return docs.withColumn("__match", benchmark_matches(F.col("text"), benchmark))


def hit_words(match: str = "__match") -> Column:
    return F.aggregate(F.col(f"{match}.spans"), F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(match: str = "__match") -> Column:
    """Hit, and over the coverage limit."""
    return (hit_words(match) > 0) & (hit_words(match) * COVERAGE_LIMIT >= F.col(f"{match}.n_words"))


@F.pandas_udf(StringType())
def _without_spans(texts: pd.Series, matches: pd.DataFrame) -> pd.Series:
    out = []
    for text, spans in zip(texts, matches["spans"]):
        if len(spans):
            raw = text.encode("utf-8", "surrogatepass")
            plain = raw.translate(WORD_BYTES)
            ends, at = [], 0
            for word in plain.split():
                at = plain.index(word, at)
                ends.append((at, at + len(word)))
                at += len(word)
            kept, at = [], 0
            for span in spans:
                kept.append(raw[at : ends[span["first"]][0]])
                at = ends[span["last"]][1]
            text = b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")
        out.append(text)
    return pd.Series(out, dtype=object)


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with the hit words of contaminated texts cut out."""
    cut = F.when(is_contaminated(), _without_spans("text", "__match")).otherwise(F.col("text"))
    return _report(docs, benchmark).withColumn("text", cut).drop("__match")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, untouched."""
    return _report(docs, benchmark).where(~is_contaminated()).drop("__match")


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = _report(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("__match.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        F.col("__match.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("__match.items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
