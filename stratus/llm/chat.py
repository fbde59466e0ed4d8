"""Turns trees of chat replies into training conversations.

Messages point to the message they answer. Every path from a root to a leaf
is a possible conversation. Self-joins double the distance each message can
look up the tree, so a thread of 1,000 turns takes ten joins. Branches are
ranked by the summed score of their messages, and the chosen paths are
written out with a chat template.

The template marks each turn as ``<|turn|>role\\n...text...<|end|>\\n``. Control
strings of common chat formats inside a text are escaped with a backslash
after their first character and can be restored exactly.

Rules for odd rows: null roles and texts count as empty, null scores as 0; a
message whose parent is missing starts a conversation; messages that answer
each other in a circle have no root and are left out; rows that repeat a
message id of a tree count once (the smallest text stays); equal scores go to
the smallest leaf id; messages without a tree form one tree; a message without an
id has no place in its tree and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.staging import stage

TURN, END = "<|turn|>", "<|end|>\n"
CONTROL_TAIL = r"(\||/?s>|/?INST\]|<?/?SYS>)"


def escape(text: Column) -> Column:
    """Break up control strings by a backslash after their first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, r"$1$2$3")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _jump_tables(messages: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ...: each message's ancestor 2^k steps up (null beyond the
    root) and the summed score on the way. The last table has no ancestors
    left, except for messages that lead into a circle."""
    parents = messages.select("tree", F.col("id").alias("parent"))
    known = messages.join(parents, ["tree", "parent"], "left_semi").select("tree", "id", F.col("parent").alias("up"), "score")
    roots = messages.join(parents, ["tree", "parent"], "left_anti").select("tree", "id", F.lit(None).cast(messages.schema["id"].dataType).alias("up"), "score")
    tables = [stage(known.unionByName(roots), "reply-jumps")]
    longest = messages.count()
    while 2 ** (len(tables) - 1) <= longest and tables[-1].where("up is not null").take(1):
        near = tables[-1]
        far = near.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        # Only messages that have not reached their root move on.
        joined = near.where("up is not null").join(far, ["tree", "up"]).select("tree", "id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"))
        tables.append(stage(joined.unionByName(near.where("up is null")), "reply-jumps"))
    return tables


def best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages of the best-scored root-to-leaf paths of every tree.

    ``messages`` has tree, id, parent, role, text and score. Returns tree,
    leaf, ``back`` (0 for the leaf, counting up to the root), role and text.
    """
    # As a struct, a missing tree equals itself in joins.
    clean = messages.where("id is not null").select(F.struct("tree").alias("tree"), "id", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    one = Window.partitionBy("tree", "id").orderBy("text", "role", "parent")
    clean = stage(clean.withColumn("copy", F.row_number().over(one)).where("copy = 1").drop("copy"), "messages")
    jumps = _jump_tables(clean.select("tree", "id", "parent", "score"))

    answered = clean.select("tree", F.col("parent").alias("id")).where("id is not null")
    leaves = jumps[-1].where("up is null").join(answered, ["tree", "id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "id"))
    chosen = leaves.withColumn("rank", rank).where(F.col("rank") <= per_tree).select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("back"))

    paths = chosen
    for k, jump in enumerate(jumps[:-1]):
        above = paths.join(jump.where("up is not null").select("tree", "id", "up"), ["tree", "id"])
        paths = stage(paths.unionByName(above.select("tree", "leaf", F.col("up").alias("id"), (F.col("back") + 2**k).alias("back"))), "reply-paths")
    return paths.join(clean, ["tree", "id"]).select("tree.tree", "leaf", "back", "role", "text")


def format_conversations(paths: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per path: tree, leaf, ``formatted`` and ``loss_spans``, the
    (start, length) in characters of the texts a model is trained on."""
    head = F.concat(F.lit(TURN), _escape_role(F.col("role")), F.lit("\n"))
    turns = paths.select("tree", "leaf", "back", (F.col("role") == loss_role).alias("loss"), head.alias("head"), escape(F.col("text")).alias("body"))
    through = Window.partitionBy("tree", "leaf").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("head") + F.length("body") + len(END)).over(through)
    start = end - len(END) - F.length("body")
    placed = turns.select("tree", "leaf", F.struct((-F.col("back")).alias("at"), F.concat("head", "body", F.lit(END)).alias("turn"), "loss", start.cast("int").alias("start"), F.length("body").alias("length")).alias("piece"))
    whole = placed.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    return whole.select(
        "tree", "leaf",
        F.array_join("pieces.turn", "").alias("formatted"),
        F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as (role, text) structs."""
    blocks = F.split(formatted, r"<\|turn\|>")
    blocks = F.slice(blocks, F.lit(2), F.size(blocks))

    def turn(block: Column) -> Column:
        cut = F.instr(block, "\n")
        role = F.substring(block, F.lit(1), cut - 1)
        text = F.substring(block, cut + 1, F.length(block) - cut - len(END))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(blocks, turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The original texts under the loss mask, joined without separators."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format the best branch of every tree, read the result back and digest
    what it says: one row per conversation."""
    formatted = format_conversations(best_branches(messages))
    read = formatted.select(
        F.col("tree").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
