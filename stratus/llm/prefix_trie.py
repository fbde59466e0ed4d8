"""Finds what conversations have in common from their first turn on.

Conversations that open with the same turns share a path from the root of a
trie; a node is one distinct sequence of opening turns. Serving and training
code uses it to compute a shared opening once.

1. Whole conversations are dealt into shards of about ``SHARD_TURNS`` turns. A
   shard holds an index from (position, turn) to the set of its conversations
   with that turn there, as a bitmap. Walking down from the root, a node's
   conversations and the bitmap of a next turn meet in those of the child, so
   each node costs one intersection whatever the number of conversations.
2. Nodes of different shards with the same path are one node. The shard that
   holds a node's smallest conversation counts it, the others do not; sums over
   subtrees are taken inside each shard, where a subtree is a run of rows, and
   then added up. An opening that a third of all conversations share costs one
   row per shard.

Only digests and lengths of the turns are moved, never texts. A conversation's
digests must fit into a task (about 100 bytes per turn).

Rules for odd rows: a null role or text counts as empty; turns stand in order of
their number, nulls first, then of role and digest; a turn stored twice counts
twice; turns without a conversation id belong to no conversation and are left
out; without any conversation there is no node, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.staging import stage

SHARD_TURNS = 1 << 15


def shard_nodes(ids: list, turns: list[list[bytes]], chars: list[list[int]]) -> Iterator[tuple]:
    """The trie of some conversations, parents before their children.

    ``turns`` and ``chars`` hold a digest and a length per turn. Yields the
    place of the parent, the path's digest, depth, number of conversations, the
    first of them, the length of the last turn, whether any conversation goes
    on, and those that end.
    """
    postings: list[dict[bytes, int]] = [{} for _ in range(max(map(len, turns), default=0))]
    ending = [0] * (len(postings) + 1)
    for slot, conversation in enumerate(turns):
        ending[len(conversation)] |= 1 << slot
        for at, turn in zip(postings, conversation):
            at[turn] = at.get(turn, 0) | 1 << slot
    stack = [((1 << len(ids)) - 1, 0, b"", -1, 0)] if ids else []
    place = 0
    while stack:
        members, depth, path, parent, length = stack.pop()
        ends, left = [], members & ending[depth]
        while left:
            low = left & -left
            ends.append(ids[low.bit_length() - 1])
            left ^= low
        left = members & ~ending[depth]
        yield parent, path, depth, members.bit_count(), ids[(members & -members).bit_length() - 1], length, left > 0, ends
        while left:
            slot = (left & -left).bit_length() - 1
            turn = turns[slot][depth]
            child = members & postings[depth][turn]
            left &= ~child
            stack.append((child, depth + 1, hashlib.blake2b(path + turn, digest_size=16).digest(), place, chars[slot][depth]))
        place += 1


def _shards(shard_turns: int):
    """Cut a partition's sorted turns into shards of whole conversations."""

    def nodes(shard: int, ids: list, turns: list, chars: list) -> pd.DataFrame:
        columns = ["parent", "path", "depth", "n_convs", "first", "chars", "has_children", "ends"]
        found = pd.DataFrame(list(shard_nodes(ids, turns, chars)), columns=columns)
        found.insert(0, "shard", shard)
        found.insert(1, "place", np.arange(len(found)))
        return found

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() << 32
        ids, turns, chars, size = [], [], [], 0
        for batch in batches:
            for conversation, turn, length in zip(batch["id"].tolist(), batch["digest"], batch["chars"].tolist()):
                if not ids or ids[-1] != conversation:
                    if size >= shard_turns:
                        yield nodes(shard, ids, turns, chars)
                        shard, ids, turns, chars, size = shard + 1, [], [], [], 0
                    ids.append(conversation)
                    turns.append([])
                    chars.append([])
                size += 1
                if turn is not None:
                    turns[-1].append(bytes(turn))
                    chars[-1].append(int(length))
        if ids:
            yield nodes(shard, ids, turns, chars)

    return run


def _subtrees(shard: pd.DataFrame) -> pd.DataFrame:
    """What a shard adds to each of its nodes: children, leaves and saved
    characters, counting a node only where its smallest conversation is."""
    shard = shard.sort_values("place", ignore_index=True)
    parent = shard["parent"].to_numpy()
    own = (shard["first"] == shard["owner"]).to_numpy()
    saved = shard["chars"].to_numpy() * (shard["n_convs"].to_numpy() - own)
    leaves = (own & ~shard["has_children"].to_numpy(bool)).astype(np.int64)
    children = np.bincount(parent[1:][own[1:]], minlength=len(shard))
    size = [1] * len(shard)
    for place in range(len(shard) - 1, 0, -1):
        size[parent[place]] += size[place]
    start = np.arange(len(shard))
    totals = {name: np.append(0, values.cumsum()) for name, values in (("n_leaves", leaves), ("saved_chars", saved))}
    sums = {name: total[start + size] - total[start] for name, total in totals.items()}
    above = shard["owner"].take(np.maximum(parent, 0)).reset_index(drop=True).where(parent >= 0, None)
    return shard[["path", "depth", "n_convs", "owner"]].assign(above=above, n_children=children, **sums)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (id, ``turn``, ``role``, ``text``), and
    the node at which each conversation ends.

    ``conversations`` may name ids that have no turns; they end at the root.
    Nodes have ``path`` (a digest of the opening turns), ``depth``, the smallest
    id of their conversations and that of their parent (``parent_`` + id), and
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on) and
    ``saved_chars``: characters from this turn on that need no second look when
    every shared opening is computed once. The second table has ``path`` and id.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    known = F.col(id_col).isNotNull()
    rows = turns.where(known).select(F.col(id_col).alias("id"), "turn", role.alias("role"), digest.alias("digest"), F.length(text).alias("chars"))
    if conversations is not None:
        # A row without a digest makes a conversation known and adds no turn.
        rows = rows.unionByName(conversations.where(known).select(F.col(id_col).alias("id")).distinct(), allowMissingColumns=True)
    id_type = turns.schema[id_col].dataType
    schema = T.StructType().add("shard", "long").add("place", "long").add("parent", "long").add("path", "binary").add("depth", "long")
    schema = schema.add("n_convs", "long").add("first", id_type).add("chars", "long").add("has_children", "boolean").add("ends", T.ArrayType(id_type))
    dealt = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "digest").select("id", "digest", F.coalesce("chars", F.lit(0)).alias("chars"))
    parts = stage(dealt.mapInPandas(_shards(shard_turns), schema), "trie-shards")

    owners = parts.groupBy("path").agg(F.min("first").alias("owner"), F.max("has_children").alias("has_children"))
    result = T.StructType().add("path", "binary").add("depth", "long").add("n_convs", "long").add("owner", id_type).add("above", id_type)
    for name in ("n_children", "n_leaves", "saved_chars"):
        result.add(name, "long")
    summed = parts.drop("ends", "has_children").join(owners, "path").groupBy("shard").applyInPandas(_subtrees, result)
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    nodes = summed.groupBy("path").agg(F.first("depth").alias("depth"), F.first("owner").alias(id_col), F.first("above").alias(f"parent_{id_col}"), *sums)
    return nodes, parts.select("path", F.explode("ends").alias(id_col))


def _digest_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    path, running = None, hashlib.sha256()
    for batch in batches:
        paths = [bytes(p) for p in batch["path"]]
        names = batch["name"].tolist()
        cuts = [0, *(i for i in range(1, len(paths)) if paths[i] != paths[i - 1]), len(paths)]
        done = []
        for low, high in zip(cuts[:-1], cuts[1:]):
            if paths[low] != path:
                if path is not None:
                    done.append((path, running.hexdigest()))
                path, running = paths[low], hashlib.sha256()
            else:
                running.update(b",")
            running.update(",".join(names[low:high]).encode())
        yield pd.DataFrame(done, columns=["path", "ends_sha256"])
    if path is not None:
        yield pd.DataFrame([(path, running.hexdigest())], columns=["path", "ends_sha256"])


def ends_digests(ends: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """A SHA-256 per path over the ids that end there, ascending, with commas
    between. A path's ids are streamed, so their number is not bounded."""
    ordered = ends.repartition("path").sortWithinPartitions("path", id_col)
    return ordered.select("path", F.col(id_col).cast("string").alias("name")).mapInPandas(_digest_lists, "path binary, ends_sha256 string")
