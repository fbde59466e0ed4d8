"""Sorts suffixes by the deep-shallow method.

Suffixes are first split by multikey sorting, eight bytes at a time, down to a
shallow depth. Groups that still agree there share long prefixes, and their
order is found with a blind trie: it stores only the depths and bytes at which
members part, so placing a suffix costs one walk and one comparison however
long the common prefix is.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 4


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two byte strings of equal length."""
    differ = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return len(a) - (differ.bit_length() + 7) // 8


def blind_trie_order(rows: list[bytes]) -> tuple[list[int], list[int]]:
    """Order of equally long rows, and each one's common prefix with the row
    before it in that order (0 for the first)."""
    length = len(rows[0])
    # A node is [depth, children by byte]; a leaf is [length, indexes of rows].
    root: list = [length, [0]]
    for i in range(1, len(rows)):
        row = rows[i]
        node = root
        while node[0] < length:
            node = node[1].get(row[node[0]]) or next(iter(node[1].values()))
        other = rows[node[1][0]]
        shared = length if row == other else _common(row, other)
        if shared == length:
            node[1].append(i)
            continue
        parent, node = None, root
        while node[0] < shared:
            parent, node = node, node[1][row[node[0]]]
        leaf = [length, [i]]
        if node[0] == shared:
            node[1][row[shared]] = leaf
            continue
        fork = [shared, {other[shared]: node, row[shared]: leaf}]
        if parent is None:
            root = fork
        else:
            parent[1][row[parent[0]]] = fork
    order: list[int] = []
    common: list[int] = []
    stack = [(root, 0)]
    while stack:
        node, before = stack.pop()
        if node[0] == length:
            order += node[1]
            common += [before] + [length] * (len(node[1]) - 1)
        else:
            children = [node[1][byte] for byte in sorted(node[1])]
            stack += [(child, node[0]) for child in reversed(children[1:])]
            stack.append((children[0], before))
    return order, common


def sort_suffixes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and the common prefix of each row
    with the one before it in that order."""
    count, length = rows.shape
    order = np.arange(count)
    common = np.zeros(count, np.int64)
    if not count:
        return order, common
    shallow = min(SHALLOW_WORDS, length // 8)
    words = np.ascontiguousarray(rows[:, : 8 * shallow]).view(">u8").astype(np.uint64)
    group = np.zeros(count, np.int64)  # of the row at each place
    for depth in range(shallow):
        sizes = np.bincount(group)
        open_ = np.flatnonzero(sizes[group] > 1)
        if not len(open_):
            break
        member = order[open_]
        order[open_] = member[np.lexsort((words[member, depth], group[open_]))]
        key = words[order, depth]
        parts = np.zeros(count, bool)
        parts[1:] = (group[1:] == group[:-1]) & (key[1:] != key[:-1])
        at = np.flatnonzero(parts)
        differ = (key[at] ^ key[at - 1]).astype(">u8").view(np.uint8).reshape(-1, 8)
        common[at] = 8 * depth + (differ != 0).argmax(axis=1)
        group = np.cumsum(parts | np.diff(group, prepend=0).astype(bool))
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts.tolist(), np.append(starts[1:], count).tolist()):
        if end - start > 1:
            members = order[start:end].copy()
            inner, shared = blind_trie_order([rows[m].tobytes() for m in members.tolist()])
            order[start:end] = members[inner]
            common[start + 1 : end] = shared[1:]
    return order, common
