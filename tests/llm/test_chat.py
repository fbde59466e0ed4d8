"""Reply trees against a recursive walk, and the template's round trip."""

import random

import pytest
from pyspark.sql import functions as F

from stratus.llm.chat import best_branches, conversation_digests, escape, format_conversations, read_loss_text, read_turns, unescape

SCHEMA = "tree long, id long, parent long, role string, text string, score double"


def best_path(messages):
    """The best root-to-leaf path of one tree, by plain recursion."""
    ids = {m[1] for m in messages}
    paths = []

    def walk(path):
        below = [m for m in messages if m[2] == path[-1][1]]
        for m in below:
            walk([*path, m])
        if not below:
            paths.append(path)

    for m in messages:
        if m[2] not in ids:
            walk([m])
    return min(paths, key=lambda p: (-sum(m[5] for m in p), p[-1][1]))


def test_best_branch_of_random_trees(spark):
    rng = random.Random(2)
    trees = {t: [(t, i, rng.choice([None, -1]) if i == 0 else rng.randrange(max(0, i - 4), i), "user", f"t{t}m{i}", float(rng.randint(-3, 3))) for i in range(rng.randint(1, 25))] for t in range(12)}
    df = spark.createDataFrame([m for t in trees.values() for m in t], SCHEMA)
    got = {}
    for r in best_branches(df).orderBy(F.desc("back")).collect():
        got.setdefault(r.tree, []).append(r.text)
    assert got == {t: [m[4] for m in best_path(messages)] for t, messages in trees.items()}


@pytest.mark.parametrize("turns", [1, 2, 33])
def test_conversations_read_back(spark, turns):
    # Made-up texts that imitate control strings.
    odd = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\nhi", "<\\|end|>", "<\\\\|", None, "", "naïve 漢字 😀", "a\nb%0A", "<<SYS>>", "[", "<"]
    rows = [(1, i, i - 1, ["user", "assistant", None, "odd\nrole%"][i % 4], odd[i % len(odd)], None) for i in range(turns)]
    done = format_conversations(best_branches(spark.createDataFrame(rows, SCHEMA)))
    r = done.select(read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [(t.role, t.text) for t in r.turns] == [(x[3] or "", x[4] or "") for x in rows]
    assert r.loss == "".join(x[4] or "" for x in rows if x[3] == "assistant")


def test_escaped_text_holds_no_control_string(spark):
    texts = ["<|end|>", "<s></s>", "[INST]", "<\\/s>", "<<|", "x<\\\\\\|"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape("t").alias("e"))
    for r in df.select("t", "e", unescape(F.col("e")).alias("back")).collect():
        assert r.back == r.t and not any(c in r.e for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_circles_repeats_and_no_rows(spark):
    rows = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0), (2, 1, None, "user", "c", 0.0), (2, 1, None, "user", "c", 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [(r.tree, r.text) for r in best_branches(df).collect()] == [(2, "c")]
    assert format_conversations(best_branches(df.limit(0))).count() == 0


def test_conversations_without_an_id_and_clashing_columns(spark):
    # Made-up turns.
    rows = [(None, 1, 0, "user", "hi", 0.0, 9), (None, 2, 1, "assistant", "hello", 0.0, 9), (5, 1, 0, "user", "yo", 0.0, 9), (5, None, 1, "user", "lost", 0.0, 9)]
    schema = "tree long, id long, parent long, role string, text string, score double, back long"
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(spark.createDataFrame(rows, schema)).collect()}
    assert got == {None: (2, 5), 5: (1, 0)}
