"""Removes every byte that lies in a long string found elsewhere too.

A string of ``WINDOW`` bytes, or another length asked for, that starts at two
places of the corpus, in one document or in two, is a repeat, and all bytes
covered by repeats go. Matches never cross documents and are judged on the input
texts.

Sorting all suffixes of a corpus would move every byte hundreds of times, so
only suffixes at anchors are sorted. An anchor is the place in a window at which
the string of a quarter of its length has the smallest hash. Equal windows have
their anchor at the same offset, so a repeat always shows as two anchors whose
surroundings agree:

1. Blocks of documents ask which of their anchors occur more than once.
2. For those, the surroundings go to the task that owns the anchor's hash.
   There the texts to the right and, reversed, to the left are put in suffix
   order. Two windows are equal when they agree far enough on both sides.
3. Blocks learn how far repeats reach around each anchor and cut the bytes.

Equal surroundings are sent once per block, so a passage with a million copies
costs as many entries as there are blocks. A string that stands in too many
different surroundings to sort in one task, such as a notice on every page, is
settled by the hashes of the windows around it, which spread over all tasks.

Rules for odd rows: a null text counts as empty; repeated rows are copies like
any other; texts shorter than a window are untouched; other columns are carried
along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.blocks import bucket_borders, document_blocks, n_buckets, read_rows, squeeze, squeeze_sorted, text_bytes, unsqueeze, unsqueeze_sorted, with_answers
from stratus.llm.staging import stage
from stratus.llm.suffixes import sort_suffixes

WINDOW = 400  # bytes of the shortest repeat; its anchor has a quarter of them
TOGETHER = 8192  # anchors whose surroundings are sorted at a time
CROWDED = 50_000  # different surroundings of one anchor that a task may sort
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Hashes:
    """Hashes of any substring of a text, from running sums modulo 2^64."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, text: np.ndarray):
        if len(self.up) <= len(text):
            size = 2 * len(text) + 1
            _Hashes.up, _Hashes.down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.up[: len(text)], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[: len(self.sums)][start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIX
        return mixed ^ (mixed >> np.uint64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, in three passes."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _left(window: int) -> int:
    """Bytes before an anchor that a window around it can cover."""
    return window - window // 4


def find_anchors(text: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of one text: positions, hashes of the anchor strings, and
    hashes of the surroundings that a window around them can cover."""
    if len(text) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = _Hashes(text)
    grams = hashes(slice(0, len(text) - window // 4 + 1), slice(window // 4, None))
    width = _left(window) + 1
    lowest = _sliding_min(grams, width)
    # A position is an anchor if it is the minimum of any window around it.
    edge = np.full(width - 1, np.uint64(2**64 - 1))
    highest = ~_sliding_min(np.concatenate([edge, ~lowest, edge]), width)
    at = np.flatnonzero(grams == highest)
    start, end = np.maximum(at - _left(window), 0), np.minimum(at + window, len(text))
    around = hashes(start, end) ^ ((at - start) * 1000 + end - at).astype(np.uint64) * MIX
    # Anchors have small hashes by choice; mixed again, they spread evenly.
    return at, (grams[at] ^ (grams[at] >> np.uint64(31))) * MIX, around


def _block_anchors(rows: pa.RecordBatch, text_col: str, window: int) -> tuple[np.ndarray, ...]:
    """The text of a block, its borders, and anchors with their document."""
    data, borders = text_bytes(rows.column(text_col))
    found = [find_anchors(data[a:b], window) for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
    doc = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
    at, gram, around = (np.concatenate(parts) if parts else np.zeros(0, np.uint64) for parts in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return data, borders, doc, at.astype(np.int64) + borders[doc], gram, around


def _ask_repeated(buckets: int, text_col: str, window: int):
    """For each bucket, the block's distinct anchor hashes, which of them it
    holds more than once, and in how many different surroundings."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, raw in zip(batch["block"], batch["rows"]):
                *_, gram, around = _block_anchors(read_rows(raw), text_col, window)
                keys, count = np.unique(gram, return_counts=True)
                _, first = np.unique(around, return_index=True)
                kinds = np.bincount(np.searchsorted(keys, gram[first]), minlength=len(keys)).astype(np.uint32)
                cut = bucket_borders(keys, buckets)
                out = [(b, block, squeeze_sorted(keys[i:j]), squeeze(count[i:j] > 1), squeeze(kinds[i:j])) for b, (i, j) in enumerate(zip(cut[:-1], cut[1:])) if j > i]
                yield pd.DataFrame(out, columns=["bucket", "block", "keys", "many", "kinds"])

    return run


def _shared_keys(keys: list[np.ndarray], many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the blocks' keys, put one after another, occur elsewhere or
    repeatedly, and the number of each distinct key."""
    _, inverse, blocks = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    return many | (blocks[inverse] > 1), inverse


def _tell_repeated(crowded: int):
    """The anchor hashes of each block that occur elsewhere or repeatedly, and
    which of them have over ``crowded`` different surroundings."""

    def run(asked: pd.DataFrame) -> pd.DataFrame:
        keys = [unsqueeze_sorted(raw) for raw in asked["keys"]]
        many, kinds = (np.concatenate([unsqueeze(raw, kind) for raw in asked[name]]) for name, kind in (("many", np.bool_), ("kinds", np.uint32)))
        repeated, inverse = _shared_keys(keys, many)
        full = np.bincount(inverse, kinds)[inverse] > crowded
        cut = np.cumsum([0, *map(len, keys)])
        out = [(block, squeeze_sorted(k[repeated[i:j]]), squeeze(full[i:j][repeated[i:j]])) for block, k, i, j in zip(asked["block"], keys, cut[:-1], cut[1:])]
        return pd.DataFrame(out, columns=["block", "keys", "crowded"])

    return run


def _windows_around(data: np.ndarray, borders: np.ndarray, doc: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all windows that cover an anchor, and their counts."""
    found = [np.zeros(0, np.uint64)]
    for d in np.unique(doc):
        a, b = borders[d], borders[d + 1]
        change = np.zeros(b - a + 1, np.int64)
        np.add.at(change, np.maximum(at[doc == d] - a - _left(window), 0), 1)
        np.add.at(change, at[doc == d] - a + 1, -1)
        starts = np.flatnonzero(np.cumsum(change)[: b - a - window + 1] > 0)
        found.append(_Hashes(data[a:b])(starts, starts + window))
    return np.unique(np.concatenate(found), return_counts=True)


def _send_surroundings(buckets: int, text_col: str, window: int):
    """For each bucket, the surroundings of the block's repeated anchors; for
    crowded ones, the hashes of the windows around them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, raw, answers in zip(batch["block"], batch["rows"], batch["answers"]):
                answers = answers if answers is not None else []
                repeated = np.concatenate([np.zeros(0, np.uint64), *(unsqueeze_sorted(a["keys"]) for a in answers)])
                crowded = repeated[np.concatenate([np.zeros(0, np.bool_), *(unsqueeze(a["crowded"], np.bool_) for a in answers)])]
                data, borders, doc, at, gram, around = _block_anchors(read_rows(raw), text_col, window)
                use = np.flatnonzero(np.isin(gram, repeated))
                out = []
                if len(crowded):
                    full = np.isin(gram[use], crowded)
                    keys, count = _windows_around(data, borders, doc[use[full]], at[use[full]], window)
                    cut = bucket_borders(keys, buckets)
                    out += [(b, block, None, None, None, squeeze(count[i:j] > 1), None, squeeze_sorted(keys[i:j])) for b, (i, j) in enumerate(zip(cut[:-1], cut[1:])) if j > i]
                    use = use[~full]
                _, first, count = np.unique(around[use], return_index=True, return_counts=True)
                use = use[first]
                order = np.argsort(gram[use], kind="stable")
                use, count = use[order], count[order]
                left = np.minimum(at[use] - borders[doc[use]], _left(window))
                right = np.minimum(borders[doc[use] + 1] - at[use], window)
                cut = bucket_borders(gram[use], buckets)
                for bucket, (i, j) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist())):
                    if j > i:
                        texts = b"".join(data[a - x : a + y].tobytes() for a, x, y in zip(at[use[i:j]].tolist(), left[i:j].tolist(), right[i:j].tolist()))
                        out.append((bucket, block, squeeze(around[use[i:j]]), squeeze(left[i:j].astype(np.uint16)), squeeze(right[i:j].astype(np.uint16)), squeeze(count[i:j] > 1), squeeze(np.frombuffer(texts, np.uint8)), None))
                yield pd.DataFrame(out, columns=["bucket", "block", "around", "left", "right", "many", "texts", "windows"])

    return run


def repeat_reach(texts: np.ndarray, left: np.ndarray, right: np.ndarray, many: np.ndarray, together: int = TOGETHER, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before each anchor the last and the first repeated
    window around it start (-1 if there is none).

    ``texts`` holds the surroundings one after another; ``many`` marks those
    that occur more than once as they are. Anchors that start differently are
    looked at apart, about ``together`` at a time.
    """
    padded = np.concatenate([np.zeros(_left(window), np.uint8), texts, np.zeros(window, np.uint8)])
    anchor = np.cumsum(left + right) - right + _left(window)
    start = np.lib.stride_tricks.sliding_window_view(padded, 8)[anchor].view(">u8").ravel()
    order = np.argsort(start)
    new = np.flatnonzero(np.diff(start[order])) + 1
    cuts = [0, *new[np.flatnonzero(np.diff(new // together)) + 1].tolist(), len(order)]
    nearest, farthest = np.full(len(left), -1), np.full(len(left), -1)
    for i, j in zip(cuts[:-1], cuts[1:]):
        some = order[i:j]
        nearest[some], farthest[some] = _reach(padded, anchor[some], left[some], right[some], many[some], window)
    return nearest, farthest


def _reach(padded: np.ndarray, anchor: np.ndarray, left: np.ndarray, right: np.ndarray, many: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    count, before_most = len(left), _left(window)
    after = np.lib.stride_tricks.sliding_window_view(padded, window)[anchor]
    after[np.arange(window) >= right[:, None]] = 0
    before = np.lib.stride_tricks.sliding_window_view(padded, before_most)[anchor - before_most][:, ::-1].copy()
    before[np.arange(before_most) >= left[:, None]] = 0
    after_order, after_common = sort_suffixes(after)
    before_order, before_common = sort_suffixes(before)

    nearest = np.where(many, np.maximum(window - right, 0), -1)
    farthest = np.where(many, left, -1)
    nearest[farthest < nearest] = farthest[farthest < nearest] = -1
    after_class, before_class = np.empty(count, np.int64), np.empty(count, np.int64)
    for back in range(before_most + 1):
        # Windows starting ``back`` bytes before their anchor are equal when
        # their anchors agree on so many bytes before and the rest after.
        able = np.flatnonzero((left >= back) & (right >= window - back))
        if len(able) < 2:
            continue
        after_class[after_order] = np.cumsum(after_common < window - back)
        before_class[before_order] = np.cumsum(before_common < back)
        key = after_class[able] * (count + 1) + before_class[able]
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        equal = np.zeros(len(able), bool)
        equal[order[1:]] = same
        equal[order[:-1]] |= same
        hit = able[equal]
        nearest[hit] = np.where(nearest[hit] < 0, back, np.minimum(nearest[hit], back))
        farthest[hit] = np.maximum(farthest[hit], back)
    return nearest, farthest


def _tell_reach(window: int):
    """How far repeats reach around each anchor, by block."""

    def run(asked: pd.DataFrame) -> pd.DataFrame:
        by_window = asked["windows"].notna()
        out = []
        if by_window.any():
            some = asked[by_window]
            keys = [unsqueeze_sorted(raw) for raw in some["windows"]]
            repeated, _ = _shared_keys(keys, np.concatenate([unsqueeze(raw, np.bool_) for raw in some["many"]]))
            cut = np.cumsum([0, *map(len, keys)])
            out += [(block, None, None, None, squeeze_sorted(k[repeated[i:j]])) for block, k, i, j in zip(some["block"], keys, cut[:-1], cut[1:])]
        if not by_window.all():
            some = asked[~by_window]
            columns = [[unsqueeze(raw, kind) for raw in some[name]] for name, kind in (("left", np.uint16), ("right", np.uint16), ("many", np.bool_), ("texts", np.uint8))]
            left, right, many, texts = (np.concatenate(c) for c in columns)
            nearest, farthest = repeat_reach(texts, left.astype(np.int64), right.astype(np.int64), many, window=window)
            cut = np.cumsum([0, *map(len, columns[0])])
            out += [(block, around, squeeze(nearest[i:j].astype(np.int16)), squeeze(farthest[i:j].astype(np.int16)), None) for block, around, i, j in zip(some["block"], some["around"], cut[:-1], cut[1:])]
        return pd.DataFrame(out, columns=["block", "around", "nearest", "farthest", "windows"])

    return run


def _mark_windows(change: np.ndarray, data: np.ndarray, borders: np.ndarray, repeated: np.ndarray, window: int) -> None:
    """Add the windows whose hashes are ``repeated`` to the running changes."""
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if b - a >= window:
            hashes = _Hashes(data[a:b])(slice(0, b - a - window + 1), slice(window, None))
            starts = a + np.flatnonzero(np.isin(hashes, repeated))
            change[starts] += 1
            change[starts + window] -= 1


def _drop_short_runs(cut: np.ndarray, text: np.ndarray, min_words: int) -> None:
    """Unmark runs of marked bytes with fewer words."""
    borders = np.flatnonzero(np.diff(cut, prepend=False, append=False)).tolist()
    for a, b in zip(borders[::2], borders[1::2]):
        if len(text[a:b].tobytes().split()) < min_words:
            cut[a:b] = False


def _cut_repeats(text_col: str, as_text: bool, window: int, min_words: int = 0):
    """Yield the block's documents with their remaining bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw, answers in zip(batch.column("rows"), batch.column("answers")):
                rows = read_rows(raw.as_py())
                data, borders, doc, at, _, around = _block_anchors(rows, text_col, window)
                answers = answers.as_py() or []
                windows = [unsqueeze_sorted(a["windows"]) for a in answers if a["windows"] is not None]
                answers = [a for a in answers if a["windows"] is None]
                known = np.concatenate([np.zeros(0, np.uint64), *(unsqueeze(a["around"], np.uint64) for a in answers)])
                nearest, farthest = (np.concatenate([np.zeros(0, np.int16), *(unsqueeze(a[name], np.int16) for a in answers)]).astype(np.int64) for name in ("nearest", "farthest"))
                order = np.argsort(known)
                place = np.searchsorted(known[order], around)
                place[place == len(known)] = 0
                found = order[place] if len(known) else np.zeros(0, np.int64)
                hit = np.flatnonzero((known[found] == around) & (farthest[found] >= 0)) if len(known) else found
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, at[hit] - farthest[found[hit]], 1)
                np.add.at(change, at[hit] - nearest[found[hit]] + window, -1)
                if windows:
                    _mark_windows(change, data, borders, np.concatenate(windows), window)
                gone = np.cumsum(change[:-1]) > 0
                kept, removed, spans = [], [], []
                for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
                    cut = gone[a:b]
                    if min_words:
                        _drop_short_runs(cut, data[a:b], min_words)
                    kept.append(data[a:b][~cut].tobytes())
                    removed.append(int(cut.sum()))
                    spans.append(int((cut[1:] & ~cut[:-1]).sum()) + int(cut[:1].sum()))
                if as_text:
                    place = rows.schema.get_field_index(text_col)
                    old = rows.column(place).to_pylist()
                    texts = [k.decode("utf-8", "ignore") if n else t for k, n, t in zip(kept, removed, old)]
                    yield rows.set_column(place, rows.schema.field(place), pa.array(texts, rows.schema.field(place).type))
                else:
                    more = {"__kept": pa.array(kept, pa.binary()), "__removed": pa.array(removed, pa.int64()), "__spans": pa.array(spans, pa.int64())}
                    yield pa.RecordBatch.from_arrays([*rows.columns, *more.values()], names=[*rows.schema.names, *more])

    return run


def _answered(docs: DataFrame, text_col: str, crowded: int, window: int) -> DataFrame:
    buckets = n_buckets(docs)
    blocks = stage(document_blocks(docs, text_col), "blocks")
    asked = blocks.mapInPandas(_ask_repeated(buckets, text_col, window), "bucket int, block long, keys binary, many binary, kinds binary")
    repeated = asked.groupBy("bucket").applyInPandas(_tell_repeated(crowded), "block long, keys binary, crowded binary")
    surroundings = with_answers(blocks, repeated).mapInPandas(
        _send_surroundings(buckets, text_col, window), "bucket int, block long, around binary, left binary, right binary, many binary, texts binary, windows binary"
    )
    reach = surroundings.groupBy("bucket").applyInPandas(_tell_reach(window), "block long, around binary, nearest binary, farthest binary, windows binary")
    return with_answers(blocks, reach)


def remove_repeats(docs: DataFrame, text_col: str = "text", crowded: int = CROWDED, window: int = WINDOW, min_words: int = 0) -> DataFrame:
    """The documents with repeated bytes cut out of their text. A character of
    which a cut leaves only some bytes goes as well; no row is dropped.

    ``window`` is the length of the shortest repeat in bytes, at least 32. With
    ``min_words``, only stretches of as many words are cut, so that passages of a
    certain number of words can be found whatever their length in bytes.
    """
    return _answered(docs, text_col, crowded, window).mapInArrow(_cut_repeats(text_col, True, window, min_words), docs.schema)


def kept_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """One row per document: id, text, ``kept`` bytes, ``n_removed`` bytes and
    ``n_spans``, the number of removed runs."""
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType(list(plain.schema)).add("__kept", "binary").add("__removed", "long").add("__spans", "long")
    cut = _answered(plain, "text", crowded, WINDOW).mapInArrow(_cut_repeats("text", False, WINDOW), schema)
    return cut.select(F.col("id").alias(id_col), F.col("text").alias(text_col), F.col("__kept").alias("kept"), F.col("__removed").alias("n_removed"), F.col("__spans").alias("n_spans"))


def repeated_bytes(spark, data_dir: str) -> DataFrame:
    """What repeats take from every document of the corpus, and a digest of
    the rest."""
    found = kept_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
