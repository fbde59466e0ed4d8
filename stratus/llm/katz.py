"""Scores texts with a Katz backoff model of word pairs.

The model is learned from part of the documents and gives every document the
log10 probability of its words and of its end. For a word w after a word h:

* if the pair was seen c times, P(w|h) = d(c) * c / c(h), where d is the
  Good-Turing discount; its count-of-counts are smoothed by a power law, so
  every count leaves some mass;
* otherwise P(w|h) = a(h) * P(w), where a(h) spreads exactly the mass that the
  pairs seen after h leave over the words not seen after h.

P(w) = (c(w) + 1/2) / (N + (V + 1) / 2) covers the V known words and one
unknown word. A text starts after the end of the one before, so the end mark is
the history of first words.

Texts are read once and turned into blocks of numbered words. Blocks ask the
tasks that own a range of word or pair hashes for counts; the answers form
count tables partitioned by that range. Histories are settled the same way: one
of the blocks that hold a pair reports its mass, and unseen events are sent to
their history to collect a(h). Traffic grows with the distinct words and pairs
per block, and a word that makes up half the corpus is one entry per block.

Rules for odd rows: a null text counts as empty and has only its end; rows that
repeat an id are scored each; without training rows every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.blocks import bucket_borders, n_buckets, numbered_words, read_rows, squeeze, squeeze_sorted, unsqueeze, unsqueeze_sorted, with_answers
from stratus.llm.staging import stage

BLOCK_BYTES = 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
PAIR_BITS = ~np.uint64(0xFF)  # 56 bits tell pairs apart
FITTED_COUNTS = 100
WORDS, PAIRS = 1, 2


class _Block:
    """An encoded block: each token with its history, document and pair."""

    def __init__(self, row):
        self.columns = read_rows(row.columns)
        self.trains = np.array(self.columns.column("trains").to_pylist(), bool)
        self.ends = unsqueeze(row.ends, np.int64)
        self.word = unsqueeze(row.tokens, np.uint32).astype(np.int64)
        self.hashes = unsqueeze(row.hashes, np.uint64)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.document = np.repeat(np.arange(len(self.ends)), self.ends - self.starts)
        self.history = np.roll(self.word, 1)  # a block ends with an end mark
        self.order = np.argsort(self.hashes)
        pair = (self.hashes[self.history] ^ (self.hashes[self.history] >> np.uint64(31))) * MIX + self.hashes[self.word]
        pair = (pair ^ (pair >> np.uint64(32))) * MIX
        pair = (pair ^ (pair >> np.uint64(29))) & PAIR_BITS
        self.pairs, self.pair_at, self.pair = np.unique(pair, return_index=True, return_inverse=True)


def _ask_counts(buckets: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _Block(row)
                trained = block.trains[block.document]
                words = np.bincount(block.word[trained], minlength=len(block.hashes))[block.order]
                pairs = np.bincount(block.pair[trained], minlength=len(block.pairs))
                out = []
                for kind, keys, counts in ((WORDS, block.hashes[block.order], words), (PAIRS, block.pairs, pairs)):
                    cut = bucket_borders(keys, buckets)
                    out += [(kind, b, row.block, squeeze_sorted(keys[i:j]), squeeze(counts[i:j])) for b, (i, j) in enumerate(zip(cut[:-1], cut[1:])) if j > i]
                yield pd.DataFrame(out, columns=["kind", "bucket", "block", "keys", "counts"])

    return run


def _tell_counts(asked: pd.DataFrame) -> pd.DataFrame:
    """Total counts for every asking block. The first block that holds a key
    owns it; the first row also carries the count-of-counts of the bucket."""
    keys = [unsqueeze_sorted(raw) for raw in asked["keys"]]
    own = np.concatenate([unsqueeze(raw, np.int64) for raw in asked["counts"]])
    _, first, inverse = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(inverse, own).astype(np.int64)
    owner = np.zeros(len(own), bool)
    owner[first] = True
    cut = np.cumsum([0, *map(len, keys)])
    out = [(k, b, block, squeeze(total[inverse[i:j]]), squeeze(owner[i:j]), None) for k, b, block, i, j in zip(asked["kind"], asked["bucket"], asked["block"], cut[:-1], cut[1:])]
    known = total[total > 0]
    histogram = np.bincount(known[known <= FITTED_COUNTS], minlength=FITTED_COUNTS + 1)
    histogram[0] = len(known)
    out[0] = (*out[0][:-1], [int(known.sum()), *histogram.tolist()])
    return pd.DataFrame(out, columns=["kind", "bucket", "block", "counts", "owner", "summary"])


def discount_power(count_of_counts: list[int]) -> float:
    """Exponent p of the Good-Turing discount d(c) = (1 + 1/c)^p, from a line
    through the logarithms of counts and their spaced count-of-counts."""
    seen = [(c, n) for c, n in enumerate(count_of_counts, 1) if n]
    if len(seen) < 2:
        return -0.5
    counts = np.array([0.0] + [c for c, _ in seen])
    after = np.append(counts[2:], 2 * counts[-1] - counts[-2])
    spaced = np.array([n for _, n in seen]) / (0.5 * (after - counts[:-1]))
    slope = np.polyfit(np.log(counts[1:]), np.log(spaced), 1)[0]
    return min(float(slope) + 1, -0.05)  # a flatter line would leave no mass


def _score(buckets: int, all_tokens: int, vocabulary: int, power: float):
    """Score what a block knows; ask histories for the weight of the rest."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = _Block(row)
                answers = sorted(row.answers, key=lambda a: (a["kind"], a["bucket"]))
                told = {k: np.concatenate([unsqueeze(a["counts"], np.int64) for a in answers if a["kind"] == k]) for k in (WORDS, PAIRS)}
                owned = np.concatenate([unsqueeze(a["owner"], np.bool_) for a in answers if a["kind"] == PAIRS])
                words = np.empty(len(block.hashes), np.int64)
                words[block.order] = told[WORDS]
                pairs = told[PAIRS]
                base = (words + 0.5) / (all_tokens + 0.5 * (vocabulary + 1))

                history = block.history[block.pair_at]
                with np.errstate(divide="ignore", invalid="ignore"):
                    seen = np.where(pairs > 0, (1 + 1 / pairs) ** power * pairs / words[history], 0.0)
                    logs = np.log10(np.where(pairs > 0, seen, base[block.word[block.pair_at]]))
                log_base = np.log10(base)[block.word]
                sums = lambda values: np.add.reduceat(values, block.starts)
                ids = block.columns.column("id").to_pylist()
                out = [(int(row.block % buckets), row.block, None, None, None, None, None, {
                    "id": ids, "held_out": (~block.trains).tolist(), "n_tokens": (block.ends - block.starts).tolist(),
                    "n_known": sums((words[block.word] > 0).astype(np.int64)).tolist(),
                    "base_score": sums(log_base).tolist(), "score": sums(logs[block.pair]).tolist(),
                })]

                mine = owned & (pairs > 0)
                mass = np.bincount(history[mine], seen[mine], len(words))
                low = np.bincount(history[mine], base[block.word[block.pair_at[mine]]], len(words))
                unseen = np.flatnonzero((pairs[block.pair] == 0) & (words[block.history] > 0))
                rank = np.empty(len(words), np.int64)
                rank[block.order] = np.arange(len(words))
                unseen = unseen[np.argsort(rank[block.history[unseen]], kind="stable")]
                events = np.bincount(rank[block.history[unseen]], minlength=len(words))
                asked = np.flatnonzero((mass[block.order] > 0) | (events > 0))
                keys, events, at = block.hashes[block.order][asked], events[asked], block.order[asked]
                cut, documents = bucket_borders(keys, buckets), block.document[unseen].astype(np.uint32)
                through = np.concatenate([[0], np.cumsum(events)])
                for b, (i, j) in enumerate(zip(cut[:-1], cut[1:])):
                    if j > i:
                        out.append((b, row.block, squeeze_sorted(keys[i:j]), squeeze(mass[at[i:j]]), squeeze(low[at[i:j]]), squeeze(events[i:j]), squeeze(documents[through[i] : through[j]]), None))
                yield pd.DataFrame(out, columns=["bucket", "block", "keys", "mass", "low", "events", "documents", "scores"])

    return run


def _back_off(asked: pd.DataFrame) -> pd.DataFrame:
    """Backoff weights of the histories of a bucket, summed by document, in
    one row per asking block. Finished scores pass through."""
    out = [(r.block, None, None, r.scores) for r in asked.itertuples(index=False) if r.scores is not None]
    asked = asked[asked["keys"].notna()]
    if len(asked):
        keys = [unsqueeze_sorted(raw) for raw in asked["keys"]]
        mass, low = (np.concatenate([unsqueeze(raw, np.float64) for raw in asked[name]]) for name in ("mass", "low"))
        _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        weight = np.log10((1 - np.bincount(inverse, mass)) / (1 - np.bincount(inverse, low)))[inverse]
        start = 0
        for block, own, events, documents in zip(asked["block"], keys, asked["events"], asked["documents"]):
            which = unsqueeze(documents, np.uint32).astype(np.int64)
            if len(which):
                total = np.bincount(which, np.repeat(weight[start : start + len(own)], unsqueeze(events, np.int64)))
                some = np.unique(which)
                out.append((block, squeeze(some.astype(np.uint32)), squeeze(total[some]), None))
            start += len(own)
    return pd.DataFrame(out, columns=["block", "documents", "weights", "scores"])


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """The scores of a block's documents with all their backoff weights."""
    scores = next(s for s in parts["scores"] if s is not None)
    total = np.array(scores["score"], np.float64)
    for documents, weights in zip(parts["documents"], parts["weights"]):
        if documents is not None:
            total[unsqueeze(documents, np.uint32)] += unsqueeze(weights, np.float64)
    return pd.DataFrame({name: list(values) for name, values in scores.items()} | {"score": total})


def katz_scores(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (words alone) and ``score`` (the model).

    ``trains`` says which documents the model learns from.
    """
    buckets = n_buckets(docs)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    encoded = stage(numbered_words(chosen, "text", BLOCK_BYTES), "numbered-words")
    asked = encoded.mapInPandas(_ask_counts(buckets), "kind int, bucket int, block long, keys binary, counts binary")
    counts = stage(asked.groupBy("kind", "bucket").applyInPandas(
        _tell_counts, "kind int, bucket int, block long, counts binary, owner binary, summary array<long>"), "ngram-counts")

    summary = counts.select("kind", F.posexplode("summary").alias("at", "n")).groupBy("kind", "at").agg(F.sum("n").alias("n"))
    found = {(r["kind"], r["at"]): r["n"] for r in summary.collect()}  # about 200 numbers
    all_tokens, vocabulary = found.get((WORDS, 0), 0), found.get((WORDS, 1), 0)
    power = discount_power([found.get((PAIRS, c + 1), 0) for c in range(1, FITTED_COUNTS + 1)])

    id_type = docs.schema[id_col].dataType
    scores = T.StructType([T.StructField("id", T.ArrayType(id_type)), T.StructField("held_out", T.ArrayType(T.BooleanType()))]
                          + [T.StructField(n, T.ArrayType(T.LongType())) for n in ("n_tokens", "n_known")]
                          + [T.StructField(n, T.ArrayType(T.DoubleType())) for n in ("base_score", "score")])
    partial = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("block", T.LongType())]
                           + [T.StructField(n, T.BinaryType()) for n in ("keys", "mass", "low", "events", "documents")]
                           + [T.StructField("scores", scores)])
    weighted = T.StructType([T.StructField("block", T.LongType()), T.StructField("documents", T.BinaryType()), T.StructField("weights", T.BinaryType()), T.StructField("scores", scores)])
    rows = T.StructType([T.StructField(f.name, f.dataType.elementType) for f in scores])
    known = with_answers(encoded, counts.drop("summary")).mapInPandas(_score(buckets, all_tokens, vocabulary, power), partial)
    done = known.groupBy("bucket").applyInPandas(_back_off, weighted).groupBy("block").applyInPandas(_add_up, rows)
    return done.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark, data_dir: str) -> DataFrame:
    """Score every document of the corpus; a fifth of them, by the checksum
    of the id, is held out of the training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return katz_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
