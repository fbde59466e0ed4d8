"""Scores document quality with gradient-boosted trees over text statistics.

Statistics are shares of characters, words and lines of the whole text; ids,
sources and languages are never inputs. Trees are grown on histograms of the
binned statistics and stored as flat arrays, complete trees of one depth, so
a batch of documents walks all trees at once in numpy.

The model is fitted on at most ``max_rows`` labelled documents, chosen by the
hash of their id; every document is scored. Rules for odd rows: a null text
counts as empty; labels that are null are no labels; without any labels every
score is 0.5; repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPT = 0.7
MAX_ROWS = 20_000
MARKS = b".,;:!?|%$&*#@/<>{}[]()\"'-_=+~^\\"


def text_statistics(text: str | None) -> list[float]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    words = raw.split()
    lines = raw.split(b"\n")
    n_words = max(1, len(words))
    spread = count[count > 0] / size
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    return [
        np.log1p(len(raw)),
        count[65:91].sum() / size,
        count[97:123].sum() / size,
        count[48:58].sum() / size,
        count[128:].sum() / size,
        (count[:32].sum() - count[10]) / size,
        count[10] / size,
        count[32] / size,
        float(-(spread * np.log2(spread)).sum()),
        lengths.mean(),
        lengths.std(),
        float(lengths.max()),
        len(set(words)) / n_words,
        len(set(zip(words, words[1:]))) / n_words,
        len(set(lines)) / len(lines),
        size / len(lines),
        *(count[list(MARKS)] / size),
    ]


@dataclass(frozen=True)
class FlatTrees:
    """Complete trees: node n has children 2n+1 (at most) and 2n+2 (above)."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        inner = self.feature.shape[1]
        if len(self.feature) and len(x):
            trees = np.arange(len(self.feature))[None, :]
            rows = np.arange(len(x))[:, None]
            node = np.zeros((len(x), len(self.feature)), np.int64)
            while node[0, 0] < inner:
                node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
            total += self.value[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 150, depth: int = 4, rate: float = 0.1, bins: int = 64, ridge: float = 1.0) -> FlatTrees:
    """Newton boosting of the logistic loss on histograms of binned columns."""
    inner, leaves = 2**depth - 1, 2**depth
    if not len(y):
        return FlatTrees(0.0, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    n, width = x.shape
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, x[:, k], side="left") for k, e in enumerate(edges)], axis=1)
    offset = binned + np.arange(width) * bins
    feature, threshold, value = (np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)  # within its level
        for level in range(depth):
            nodes = 2**level
            cell = (node[:, None] * width * bins + offset).ravel()
            shape = (nodes, width, bins)
            g = np.bincount(cell, np.repeat(gradient, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(weight, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(h < 1) | (all_h - h < 1)] = 0
            gain = gain[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            split = gain[np.arange(nodes), best] > 1e-9
            column, cut = best // (bins - 1), best % (bins - 1)
            at = 2**level - 1 + np.arange(nodes)
            feature[t, at] = column
            threshold[t, at] = np.where(split, edges[column, cut], np.inf)
            node = 2 * node + (x[np.arange(n), column[node]] > threshold[t, at][node])
        g, h = np.bincount(node, gradient, leaves), np.bincount(node, weight, leaves)
        value[t] = rate * g / (h + ridge)
        total += value[t][node]
    return FlatTrees(base, feature, threshold, value)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into one of the folds, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> FlatTrees:
    """Fit on labelled documents outside the held-out fold (2 of 4)."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), 4, 2))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", statistics("text").alias("x")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["x"]))  # the same trees on every run
    width = len(text_statistics(""))
    return fit_trees(np.array([r["x"] for r in rows]).reshape(-1, width), np.array([float(r["quality"]) for r in rows]))


def quality_score(text: Column, model: FlatTrees) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        width = len(text_statistics(""))
        return pd.Series(model.score(np.array([text_statistics(t) for t in texts]).reshape(-1, width)))

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, all columns untouched."""
    model = fit_quality(docs, labels)
    return docs.withColumn("__score", quality_score(F.col("text"), model)).where(F.col("__score") >= ACCEPT).drop("__score")


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality score and decision for every document of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
