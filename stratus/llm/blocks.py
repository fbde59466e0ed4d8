"""Documents in blocks of a few megabytes, and questions put about them.

Some operators need facts about a text's pieces that only the whole corpus can
tell, such as how often a word occurs. Moving every piece with its document is
costly. Instead each block sends its distinct pieces, as compact arrays, to the
task that owns their bucket, and gets one compact answer per bucket back. A
piece that occurs everywhere costs one entry per block, never one per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


END = b"\n"  # the mark after a document's last word, never part of a word


def _write_rows(rows: pa.RecordBatch, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=compression)) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _cut(batches: Iterator[pa.RecordBatch], text_col: str, block_bytes: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of about ``block_bytes`` of text, with an id for each."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text_col)), 0)).cumsum()
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + block_bytes, side="right")))
            yield block, batch.slice(start, end - start)
            block += 1
            start = end


def document_blocks(docs: DataFrame, text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """Rows of (block, rows): an id and a compressed Arrow batch of whole
    documents with all their columns. Nulls and repeated rows stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _cut(batches, text_col, block_bytes):
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "rows": pa.array([_write_rows(rows, "zstd")], pa.binary())})

    return docs.mapInArrow(run, "block long, rows binary")


def read_rows(raw: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(raw).read_next_batch()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and their borders in it."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, borders, data = column.buffers()
    at = np.frombuffer(borders, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def numbered_words(docs: DataFrame, text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """Blocks of words instead of text: ``tokens`` numbers the words of all
    documents, each followed by an end mark; ``ends`` has the border after each
    document, ``hashes`` one hash per distinct word by its number, and
    ``columns`` the other columns. Words are split at white space, with A-Z
    lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _cut(batches, text_col, block_bytes):
            data, borders = text_bytes(rows.column(text_col))
            text = data.tobytes().lower()
            numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
            tokens = []
            for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
                words = text[a:b].split()
                words.append(END)
                tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
            done = {
                "columns": _write_rows(rows.select([c for c in rows.schema.names if c != text_col])),
                "ends": squeeze(np.cumsum([len(t) for t in tokens])), "tokens": squeeze(np.concatenate(tokens)), "hashes": squeeze(hashes),
            }
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64())} | {k: pa.array([v], pa.binary()) for k, v in done.items()})

    return docs.mapInArrow(run, "block long, columns binary, ends binary, tokens binary, hashes binary")


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each block with the list of its answers (one per bucket at most)."""
    fields = [c for c in answers.columns if c != "block"]
    return blocks.join(answers.groupBy("block").agg(F.collect_list(F.struct(*fields)).alias("answers")), "block", "left")


def squeeze(values: np.ndarray) -> bytes:
    """Compress an array, byte planes apart."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unsqueeze(raw: bytes, dtype: type) -> np.ndarray:
    size = int.from_bytes(raw[:8], "little")
    planes = np.frombuffer(pa.decompress(raw[8:], size, codec="zstd", asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(dtype).ravel()


def squeeze_sorted(values: np.ndarray) -> bytes:
    """Compress ascending unsigned integers by their differences."""
    return squeeze(np.diff(values, prepend=np.uint64(0)))


def unsqueeze_sorted(raw: bytes) -> np.ndarray:
    return unsqueeze(raw, np.uint64).cumsum(dtype=np.uint64)


def n_buckets(df: DataFrame) -> int:
    """As many buckets as the session deals shuffles into."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_borders(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range starts in ascending 64-bit keys."""
    cuts = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, cuts), [len(keys)]]).astype(np.int64)
