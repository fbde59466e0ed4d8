"""Packs documents into training sequences of several permitted lengths.

Tokens are UTF-8 bytes, as in byte-level models, and every piece of a document
is followed by one end mark. Pieces are placed longest first into the open
sequence with the least room that still fits. When none fits, the permitted
length with the lowest cost per expected token is opened, where a sequence's
cost grows with its length and with the square of its length (attention). In
the end each sequence shrinks to the shortest permitted length that holds it.

Every task packs its own documents in blocks of bounded size, so nothing is
shuffled and memory does not depend on the table. Documents longer than the
longest sequence are cut into pieces between characters; nothing is dropped.
Null and empty texts take one end mark each; repeated rows are packed each.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTHS = (2048, 4096, 8192)
ATTENTION_SCALE = 65_536  # length at which attention costs as much as the rest
BLOCK_BYTES = 32 << 20
BLOCK_PIECES = 50_000


def sequence_cost(length: int) -> float:
    return length * (1 + length / ATTENTION_SCALE)


def _expected_fill(room: int, shorter: list[int], count: int) -> int:
    """Tokens that the longest remaining pieces would add to ``room``."""
    free = room
    while count and free >= shorter[0]:
        count = bisect_right(shorter, free, 0, count)
        if count:
            count -= 1
            free -= shorter[count]
    return room - free


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, list[int]]]:
    """Sequences as (permitted length, indexes of the pieces in it)."""
    lengths = tuple(sorted(lengths))
    order = sorted(range(len(sizes)), key=lambda i: (sizes[i], -i))
    ascending = [sizes[i] for i in order]
    rooms: list[int] = []  # distinct free sizes, ascending
    by_room: dict[int, list[int]] = {}
    contents: list[list[int]] = []
    for rank in range(len(order) - 1, -1, -1):
        piece, size = order[rank], ascending[rank]
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            sequence = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            fitting = [c for c in lengths if c >= size]
            room = min(fitting, key=lambda c: sequence_cost(c) / (size + _expected_fill(c - size, ascending, rank)))
            sequence = len(contents)
            contents.append([])
        contents[sequence].append(piece)
        if room > size:
            if room - size not in by_room:
                insort(rooms, room - size)
            by_room.setdefault(room - size, []).append(sequence)
    used = [sum(sizes[i] for i in c) for c in contents]
    return [(lengths[bisect_left(lengths, n)], c) for n, c in zip(used, contents)]


def cut_text(text: str | None, longest: int) -> Iterator[tuple[int, bytes]]:
    """Pieces of at most ``longest`` bytes with their start, cut between characters."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    start = 0
    while True:
        end = min(len(raw), start + longest)
        while end < len(raw) and raw[end] & 0xC0 == 0x80:
            end -= 1
        yield start, raw[start:end]
        start = end
        if start >= len(raw):
            return


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: its ``length``, ``n_tokens`` in use, and the
    ``doc_ids``, start bytes (``starts``) and ``texts`` of its pieces."""
    if min(lengths) < 5:
        raise ValueError("a sequence must hold at least one character and an end mark")

    def sequences(pieces: list[tuple]) -> pd.DataFrame:
        rows = []
        for length, members in pack([len(p[2]) + 1 for p in pieces], lengths):
            chosen = [pieces[i] for i in members]
            rows.append((
                length, sum(len(p[2]) + 1 for p in chosen), [p[0] for p in chosen], [p[1] for p in chosen],
                [p[2].decode("utf-8", "surrogatepass") for p in chosen],
            ))
        return pd.DataFrame(rows, columns=["length", "n_tokens", "doc_ids", "starts", "texts"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: list[tuple] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["id"].astype(object), batch["text"]):
                for start, raw in cut_text(text, max(lengths) - 1):
                    pieces.append((None if pd.isna(doc_id) else doc_id, start, raw))
                    size += len(raw)
                if size >= BLOCK_BYTES or len(pieces) >= BLOCK_PIECES:
                    yield sequences(pieces)
                    pieces, size = [], 0
        if pieces:
            yield sequences(pieces)

    schema = T.StructType([
        T.StructField("length", T.IntegerType()),
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("starts", T.ArrayType(T.LongType())),
        T.StructField("texts", T.ArrayType(T.StringType())),
    ])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)


def packed_sequences(spark, data_dir: str) -> DataFrame:
    """The whole corpus as training sequences of 2, 4 or 8 thousand tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
