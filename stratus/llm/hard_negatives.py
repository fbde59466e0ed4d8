"""Finds hard negatives: rows of another label that score close to a positive.

An anchor's positives are the rows of its own label with the highest inner
product. Next to a positive with score p, a hard negative is a row of another
label that scores between ``EASIEST`` and ``HARDEST`` hundredths of p; rows above
that are likely unmarked positives.

1. Candidates are put in the order of a Hilbert curve through all dimensions, so
   rows near each other in space are near each other on disk, and are written as
   Parquet rows of ``BLOCK_ROWS`` vectors. A zone map keeps each block's lowest
   and highest value per dimension and its number of rows per label.
2. With interval arithmetic, a zone map bounds the scores that an anchor can have
   in a block. A window is looked for only in blocks whose bounds meet it. For
   the positives, which have no window, the bounds of the blocks that hold enough
   rows of the label give the least score worth reading for.
3. Blocks meet the packs of ``PACK`` anchors that need them and give the first few
   rows of each window; the best over all blocks remain.

Components are rounded down to multiples of 1/``SCALE``, so scores are exact
integers and ties are real. In data without any clusters, bounds in many
dimensions are wide, and every block is read.

Rules for odd rows: rows without label or vector, and vectors with a null, NaN or
infinite component take no part; of rows that repeat an id, the one with the
smallest label and vector counts; missing trailing dimensions are zero; scores
beyond 2^63 are not supported. Without positives or negatives there is no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.blocks import squeeze, unsqueeze
from stratus.llm.staging import stage

SCALE = 256
BLOCK_ROWS = 2048
PACK = 512  # anchors that meet a block together
CURVE_BITS = 2  # per dimension
EASIEST, HARDEST = 30, 90
POSITIVES, NEGATIVES = 5, 10  # per anchor, and per positive
EXACT = 2.0**53  # below this, sums of doubles are exact integers
LEAST, GREATEST = -(2**63), 2**63 - 1


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place of each point (rows of integers below 2^bits) on a Hilbert curve
    through all dimensions, as rows of bytes that sort in curve order."""
    x = points.astype(np.int64).T.copy()
    dimensions = len(x)
    # Undo the turns and flips of ever smaller cubes, from the largest down.
    for level in range(bits - 1, 0, -1):
        half = 1 << level
        for i in range(dimensions):
            flip = (x[i] & half) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (half - 1))
            x[0] ^= np.where(flip, half - 1, swap)
            x[i] ^= swap
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8), axis=0).T


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exactly."""
    if np.abs(a).sum(axis=1, dtype=float).max(initial=0) * np.abs(b).max(initial=0) < EXACT:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector in each box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _products(up, low) + _products(down, high), _products(up, high) + _products(down, low)


def _packs(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The same rows in tables of ``size``; the last one may be shorter."""
    held: list[pd.DataFrame] = []
    count = 0
    for batch in batches:
        while count + len(batch) >= size:
            yield pd.concat([*held, batch.iloc[: size - count]], ignore_index=True)
            batch, held, count = batch.iloc[size - count :], [], 0
        if len(batch):
            held.append(batch)
            count += len(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def _write_packs(name: str, size: int, more):
    """Write ids, labels and vectors of many rows as one, with what ``more``
    makes of them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for rows in _packs(batches, size):
            vectors = np.frombuffer(b"".join(rows["v"]), np.int64).reshape(len(rows), -1)
            columns = {"ids": rows["id"].to_numpy(np.int64), "labels": rows["label"].to_numpy(np.int64), "vectors": vectors} | more(rows, vectors)
            yield pd.DataFrame([{name: number} | {key: squeeze(value.ravel()) for key, value in columns.items()}])
            number += 1

    return run


def _read(row, *names: str) -> list[np.ndarray]:
    """Columns of a pack; those with several values per row as matrices."""
    return [unsqueeze(getattr(row, name), np.int64) for name in names]


def _zone_map(rows: pd.DataFrame, vectors: np.ndarray) -> dict[str, np.ndarray]:
    kinds, counts = np.unique(rows["label"].to_numpy(np.int64), return_counts=True)
    return {"low": vectors.min(axis=0), "high": vectors.max(axis=0), "kinds": kinds, "counts": counts}


def _windows(rows: pd.DataFrame, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Bounds of up to ``POSITIVES`` windows per anchor; the others are empty."""
    found = {}
    for name, empty in (("least", GREATEST), ("most", LEAST)):
        found[name] = np.full((len(rows), POSITIVES), empty, np.int64)
        for row, bounds in zip(found[name], rows[name]):
            row[: len(bounds)] = bounds
    return found


def _score_floors(count: int):
    """Scores that ``count`` rows of an anchor's label are sure to reach, going
    by the zone map of one block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, labels, vectors, low, high, kinds, counts = _read(row, "ids", "labels", "vectors", "low", "high", "kinds", "counts")
                use = np.isin(labels, kinds[counts > count])  # one of them may be the anchor
                least, _ = score_bounds(vectors.reshape(len(ids), -1)[use], low[None], high[None])
                yield pd.DataFrame({"id": ids[use], "floor": least[:, 0]})

    return run


def _choose_blocks(same_label: bool):
    """Pairs of a pack and a block whose bounds meet a window of any anchor."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chosen = []
            for row in batch.itertuples(index=False):
                labels, vectors, low, high, kinds, least, most = _read(row, "labels", "vectors", "low", "high", "kinds", "least", "most")
                lowest, highest = score_bounds(vectors.reshape(len(labels), -1), low[None], high[None])
                meets = ((least.reshape(len(labels), -1) <= highest) & (most.reshape(len(labels), -1) >= lowest)).any(axis=1)
                fits = np.isin(labels, kinds) if same_label else (len(kinds) > 1) | (labels != kinds[0])
                chosen.append(bool((meets & fits).any()))
            yield batch.loc[chosen, ["pack", "block"]]

    return run


def _first_rows(count: int, same_label: bool):
    """The first ``count`` rows of a block in each window of a pack's anchors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                anchors, labels, vectors, least, most = _read(row, "ids", "labels", "vectors", "least", "most")
                ids, others, candidates = _read(row, "block_ids", "block_labels", "block_vectors")
                scores = _products(vectors.reshape(len(anchors), -1), candidates.reshape(len(ids), -1))
                found = []
                for anchor, label, score, low, high in zip(anchors, labels, scores, least.reshape(len(anchors), -1), most.reshape(len(anchors), -1)):
                    able = (others == label) & (ids != anchor) if same_label else others != label
                    for window in np.flatnonzero(low <= high):
                        hit = np.flatnonzero(able & (score >= low[window]) & (score <= high[window]))
                        if len(hit) > count:
                            hit = hit[score[hit] >= np.partition(score[hit], -count)[-count]]
                        hit = hit[np.lexsort((ids[hit], -score[hit]))[:count]]
                        found.append((np.full(len(hit), anchor), np.full(len(hit), window), ids[hit], score[hit]))
                if found:
                    yield pd.DataFrame(dict(zip(["anchor", "window", "id", "score"], map(np.concatenate, zip(*found)))))

    return run


def _search(anchors: DataFrame, blocks: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The first ``count`` rows in each window of each anchor, with their rank."""
    packs = stage(_in_curve_order(anchors).mapInPandas(_write_packs("pack", PACK, _windows), _binary("pack", "ids", "labels", "vectors", "least", "most")), "anchor-packs")
    # The anchors are the stated queries; as packs, they are compared with zone maps.
    meeting = packs.crossJoin(blocks.select("block", "low", "high", "kinds"))
    needed = stage(meeting.mapInPandas(_choose_blocks(same_label), "pack long, block long"), "needed-blocks")
    vectors = blocks.select("block", *(F.col(c).alias(f"block_{c}") for c in ("ids", "labels", "vectors")))
    found = needed.join(vectors, "block").join(packs, "pack").mapInPandas(_first_rows(count, same_label), "anchor long, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "id")
    return stage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count), "window-rows")


def _binary(key: str, *columns: str) -> str:
    return ", ".join([f"{key} long", *(f"{c} binary" for c in columns)])


def _in_curve_order(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("place", "id").sortWithinPartitions("place", "id")


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Usable rows: id, label, vector as 64-bit integers and place on the curve."""
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), numbers.alias("v"))
    usable = usable.where("id is not null and label is not null and v is not null")
    usable = usable.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    row = F.struct("label", F.transform("v", lambda x: F.floor(x * SCALE)).alias("v"))
    whole = stage(usable.groupBy("id").agg(F.min(row).alias("row")).select("id", "row.*"), "whole-vectors")
    width = whole.agg(F.max(F.size("v"))).first()[0] or 0
    # The curve's cells are cut at the mean and one deviation to each side.
    middle, step = whole.select(F.explode("v").alias("x")).agg(F.coalesce(F.avg("x"), F.lit(0.0)), F.coalesce(F.stddev_pop("x"), F.lit(0.0))).first()

    @F.pandas_udf("struct<v:binary,place:binary>")
    def placed(vectors: pd.Series) -> pd.DataFrame:
        table = np.zeros((len(vectors), width), np.int64)
        for row, vector in zip(table, vectors):
            row[: len(vector)] = vector
        cells = np.clip(np.floor((table - middle) / (step or 1.0)) + 2, 0, 3).astype(np.int64)
        return pd.DataFrame({"v": [row.tobytes() for row in table], "place": [key.tobytes() for key in hilbert_keys(cells)]})

    return stage(whole.select("id", "label", placed("v").alias("p")).select("id", "label", "p.*"), "curve-places")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for the rows whose id fulfils ``is_anchor``, a condition on
    the column ``id``: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``."""
    placed = whole_vectors(rows, id_col, vector_col, label_col)
    columns = _binary("block", "ids", "labels", "vectors", "low", "high", "kinds", "counts")
    blocks = stage(_in_curve_order(placed).mapInPandas(_write_packs("block", BLOCK_ROWS, _zone_map), columns), "vector-blocks")
    anchors = placed.where(is_anchor)

    packs = _in_curve_order(anchors).mapInPandas(_write_packs("pack", PACK, lambda rows, vectors: {}), _binary("pack", "ids", "labels", "vectors"))
    floors = packs.crossJoin(blocks.select("low", "high", "kinds", "counts")).mapInPandas(_score_floors(POSITIVES), "id long, floor long")
    floors = floors.groupBy("id").agg(F.max("floor").alias("floor"))
    bounds = F.array(F.coalesce("floor", F.lit(LEAST))).alias("least"), F.array(F.lit(GREATEST)).alias("most")
    positives = _search(anchors.join(floors, "id", "left").select("id", "label", "v", "place", *bounds), blocks, POSITIVES, True)
    positives = positives.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    # score >= 30 % and <= 90 % of the positive's, in whole numbers
    least, most = F.col("positive_score") * EASIEST, F.col("positive_score") * HARDEST
    least = ((least + F.pmod(-least, F.lit(100))) / 100).cast("long")
    most = ((most - F.pmod(most, F.lit(100))) / 100).cast("long")
    windows = positives.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("window", least.alias("least"), most.alias("most")))).alias("w"))
    asking = anchors.join(windows, "id").select("id", "label", "v", "place", F.col("w.least").alias("least"), F.col("w.most").alias("most"))
    negatives = _search(asking, blocks, NEGATIVES, False)
    return negatives.join(positives, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
