"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint is the bitwise majority over the hashes of
its word shingles. Two documents are linked when their fingerprints differ
in at most two bits, and linked documents form components.

Finding the links without comparing all pairs takes two steps:

1. The fingerprint is cut into three segments. Two differing bits leave at
   least one segment untouched, and the segment after it has at most two
   errors. Each segment is also decoded to every codeword of the perfect
   (23, 12) Golay code within distance 4; two segments at distance 2 or less
   always share such a codeword (the one nearest to their midpoint). So
   linked fingerprints share a key made of one exact segment and one
   codeword of the next. Fingerprints that share no key are done.
2. The others are joined on their one-bit neighbours: two fingerprints have
   a common neighbour exactly when they differ in two bits or fewer. A
   neighbour belongs to at most 65 fingerprints, so a group of thousands of
   near copies never expands into pairs.

Rules for odd rows: a null text counts as empty; texts without words share
fingerprint zero and link like any other; repeated rows get equal results;
a null id never names a component unless all its members lack ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.components import star_components
from stratus.llm.staging import stage

SEED = 42
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # (lowest bit, width)
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as an unsigned integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    width = min(shingle_words, len(words))
    first = (ends - sizes)[: len(words) - width + 1].tolist()
    last = ends[width - 1 :].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first, last)], np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words after division by the Golay generator."""
    rest = words.astype(np.int64).copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return rest


def _error_patterns(radius: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """For each of the 2,048 syndromes, its error patterns of that weight or
    less (six at most), and how many there are."""
    patterns = [0]
    layer = [(0, 0)]
    for _ in range(radius):
        layer = [(word | 1 << bit, bit + 1) for word, low in layer for bit in range(low, 23)]
        patterns += [word for word, _ in layer]
    words = np.array(patterns, np.int64)
    found = np.zeros((2048, 6), np.int64)
    count = np.zeros(2048, np.int64)
    for word, syndrome in zip(words.tolist(), _syndrome(words).tolist()):
        found[syndrome, count[syndrome]] = word
        count[syndrome] += 1
    return found, count


def candidate_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """Up to 18 keys per fingerprint; any two within two bits share one."""
    patterns, count = _error_patterns()
    values = fingerprints.astype(np.uint64)
    parts = [((values >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    keys = []
    valid = []
    for number, exact in enumerate(parts):
        near = parts[(number + 1) % len(parts)]
        syndrome = _syndrome(near)
        codeword = (near[:, None] ^ patterns[syndrome]) >> 11
        keys.append((number << 34) | (exact[:, None] << 12) | codeword)
        valid.append(np.arange(6)[None, :] < count[syndrome][:, None])
    table, kept = np.hstack(keys), np.hstack(valid)
    return [row[mask] for row, mask in zip(table, kept)]


def _labelled(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per document: ``id``, ``text_hash``, ``fp``, and ``root``, the
    fingerprint that stands for its component, with ``component_id``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    @F.pandas_udf("array<long>")
    def keys(values: pd.Series) -> pd.Series:
        return pd.Series(candidate_keys(values.to_numpy(np.int64).view(np.uint64)))

    marked = stage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), fingerprint(F.col(text_col)).alias("fp")), "fingerprints")
    distinct = stage(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")

    keyed = distinct.select("fp", F.explode(keys("fp")).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low != high")
    candidates = keyed.join(shared.select("key"), "key", "left_semi").select("fp").distinct()

    neighbours = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in range(64)])
    meeting = candidates.select("fp", F.explode(neighbours).alias("near")).groupBy("near").agg(F.sort_array(F.collect_set("fp")).alias("fps"))
    links = meeting.where(F.size("fps") > 1).select(F.explode(F.slice("fps", 2, 64)).alias("a"), F.col("fps")[0].alias("b")).distinct()

    roots = star_components(links)
    named = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of two bits."""
    fingerprint = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return _labelled(docs, id_col, text_col, shingle_words).select(F.col("id").alias(id_col), fingerprint, "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """The documents, all columns kept, with one row left of each component: the
    one with the smallest id, rows without an id last. Rows are told apart by id
    and text, so repeated and missing ids neither lose nor keep other texts."""
    rows = _labelled(docs, id_col, text_col, shingle_words)
    leaders = rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("first"))
    leaders = leaders.select(F.col("first.id").alias("__id"), F.col("first.text_hash").alias("__hash"))
    found = docs.withColumn("__text", F.xxhash64(text_col)).join(leaders, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__hash")))
    one = Window.partitionBy("__id", "__hash").orderBy(F.lit(0))
    return found.withColumn("__copy", F.row_number().over(one)).where("__copy = 1").select(*docs.columns)


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document of the corpus."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3)
