"""The prefix trie against one built turn by turn in plain Python."""

import hashlib
import random
from collections import defaultdict

from stratus.llm.prefix_trie import ends_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def plain_trie(conversations):
    """Rows of the trie of {id: [(role, text), ...]}, and the ids ending at each node."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        parent = members[node[:-1]][0] if node else None
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        rows.add((convs[0], len(node), parent, len(convs), children[node], sum(not children[n] for n in below), saved, digest))
    return rows


def built(turns, conversations=None, **options):
    nodes, ends = prefix_trie(turns, conversations, **options)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    return [tuple(r) for r in nodes.join(ends_digests(ends), "path", "left").select(*columns).collect()]


def test_equals_a_plain_trie_over_many_shards(spark):
    dice = random.Random(5)
    made_up = {c: [(dice.choice("ua"), dice.choice(["", "é", "hi", "hello"])) for _ in range(dice.choice([1, 2, 3, 9]))] for c in range(-20, 280)}
    made_up |= {c: [("u", "common"), ("a", "answer")] for c in range(300, 500)}
    rows = [(c, i, role, text, "clash") for c, turns in made_up.items() for i, (role, text) in enumerate(turns)]
    dice.shuffle(rows)
    for shard_turns in (7, 1 << 15):
        got = built(spark.createDataFrame(rows, SCHEMA), shard_turns=shard_turns)
        assert len(got) == len(set(got)) and set(got) == plain_trie(made_up)


def test_odd_rows(spark):
    rows = [(1, None, None, "first", ""), (1, 0, "u", None, ""), (1, 0, "u", None, ""), (2, None, "", "first", ""), (None, 0, "u", "lost", "")]
    silent = spark.createDataFrame([(3,), (3,), (2,), (None,)], "conv_id long")
    want = plain_trie({1: [("", "first"), ("u", ""), ("u", "")], 2: [("", "first")], 3: []})
    assert set(built(spark.createDataFrame(rows, SCHEMA), silent)) == want


def test_empty_table(spark):
    assert built(spark.createDataFrame([], SCHEMA)) == []


def test_long_conversation_is_walked_without_recursion(spark):
    rows = [(c, i, "u", str(i), "") for c in (1, 2) for i in range(3000)]
    got = built(spark.createDataFrame(rows, SCHEMA))
    assert len(got) == 3001
    assert max(r[6] for r in got) == sum(len(str(i)) for i in range(3000))
