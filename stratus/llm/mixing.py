"""Mixes sources by weight, repeating or leaving out whole documents.

Every source gets a share of all words in proportion to its weight, but at most
``MOST_COPIES`` times its own words; what it can't take goes to the others. Each
document of a source is then due the same fractional number of copies. Whole
copies are taken as they are, and the fractions are settled by pivotal rounding:

* Two open documents meet. Words move from one to the other, in a random
  direction whose odds keep both expectations, until one of them is taken or
  left. Their words in the mix stay the same in sum.
* The document still open meets the next one. Groups of about ``FAN_IN``
  documents settle apart from each other, the ones they leave open form groups
  in turn, and so on: a tree whose last node leaves one document per source.

The last one goes to the nearer end, so a source misses its target by half a
document at most, whatever its size. The random numbers are hashes of the
documents, so a rerun takes the same ones.

Rules for odd rows: a null text has no words; documents without words take no
part in the rounding and are taken zero words; a null source is one source, the
last; repeated rows are documents of their own; without documents the result is
empty. Groups are cut by row numbers, so not even rows with equal ids and texts
pile up in one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.staging import stage

MOST_COPIES = 3
FAN_IN = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int = MOST_COPIES) -> DataFrame:
    """``target`` words for each row of (source, ``source_size``).

    Sources take the weights in turn, ordered by code point with null last.
    """
    parts = stage(sizes.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()), "sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    place = F.col("offset") + F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighted = stage(parts.join(offsets, "part").select("source", "source_size", weight.cast("double").alias("weight")), "weighted-sources")

    # Sources above their limit stop there; the rest share again, until none is above.
    limit = F.col("source_size") * F.lit(float(most))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, None
    while True:
        stopped = limit < F.lit(share) * F.col("weight")
        taken, open_weight, count = weighted.agg(
            F.coalesce(F.sum(F.when(stopped, limit)), F.lit(0.0)), F.sum(F.when(~stopped, F.col("weight"))), F.count(F.when(stopped, 1))
        ).first()
        if count == full or not open_weight:
            return weighted.withColumn("target", F.least(limit, F.lit(share) * F.col("weight"))).drop("weight")
        share, full = (total - taken) / open_weight, count


def _meet(old: Column, new: Column) -> Column:
    """Move words between two documents until one of them is settled."""
    x, y, s, t = old["chance"], new["chance"], old["size"], new["size"]
    room, rest = (1 - x) * s, y * t  # words that the old can take, and the new can give
    held, free = x * s, (1 - y) * t  # and the other way round
    gain, loss = F.least(room, rest), F.least(held, free)
    dice = F.pmod(F.xxhash64(old["dice"], new["dice"]), F.lit(1 << 52)) / F.lit(float(1 << 52))
    # Whichever document reaches its end first is set to it exactly.
    first = F.when(room <= rest, 1.0).otherwise(x + rest / s), F.when(held <= free, 0.0).otherwise(x - free / s)
    second = F.when(rest <= room, 0.0).otherwise(y - room / t), F.when(free <= held, 1.0).otherwise(y + held / t)
    up = dice * (gain + loss) < loss
    return F.array(old.withField("chance", F.when(up, first[0]).otherwise(first[1])), new.withField("chance", F.when(up, second[0]).otherwise(second[1])))


def _open(document: Column) -> Column:
    return (document["chance"] > 0) & (document["chance"] < 1)


def _settle(group: Column) -> Column:
    """All documents of a group, at most one of them still open."""

    def step(state: Column, new: Column) -> Column:
        pair = F.when(state["open"].isNull(), F.array(new)).otherwise(_meet(state["open"], new))
        return F.struct(state["done"].alias("done"), pair.alias("pair"))

    def split(state: Column) -> Column:
        done = F.concat(state["done"], F.filter(state["pair"], lambda d: ~_open(d)))
        return F.struct(done.alias("done"), F.get(F.filter(state["pair"], _open), F.lit(0)).alias("open"))

    nothing = F.slice(group, 1, 0)
    start = F.struct(nothing.alias("done"), F.get(nothing, F.lit(0)).alias("open"))
    # One step over a one-element array names the pair, so it is computed once.
    return F.aggregate(
        group,
        start,
        lambda state, new: F.transform(F.array(step(state, new)), split)[0],
        lambda state: F.concat(state["done"], F.filter(F.array(state["open"]), lambda d: d.isNotNull())),
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = MOST_COPIES, fan_in: int = FAN_IN
) -> DataFrame:
    """One row per document: id, ``size`` in words, ``source``, ``source_size``
    and ``target`` of its source, and the ``copies`` of it that the mix takes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    sized = stage(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"), size.alias("size"), F.xxhash64(F.col(id_col), text).alias("dice")), "document-sizes")
    targets = stage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "source-targets")
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sized.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("chance", due - F.floor(due))

    source = ["source", "source_size", "target"]
    document = ["size", "dice", "id", "chance"]
    plain = (F.col("size") == 0) | (F.col("chance") == 0)
    settled = [rated.where(plain).select(*source, *document)]
    left = stage(rated.where(~plain).select(*source, *document), "open-documents")
    groups = math.ceil(left.count() / fan_in)
    while groups:
        dealt = left.withColumn("bucket", F.pmod("dice", F.lit(groups)))
        place = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("dice", "id", "size"))
        numbered = dealt.withColumn("part", F.floor((place - 1) / fan_in))
        # Long documents first: the one left open at the end is then a short one.
        group = F.sort_array(F.collect_list(F.struct(*document)), asc=False)
        met = numbered.groupBy(*source, "bucket", "part").agg(group.alias("group")).select(*source, "part", F.explode(_settle(F.col("group"))).alias("d"))
        met = stage(met.select(*source, "part", "d.*"), "met-documents")
        still = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(met.where(~still).drop("part"))
        left = met.where(still).drop("part")
        if groups == 1 and not met.where("part > 0").limit(1).count():
            break
        groups = math.ceil(groups / fan_in)
    settled.append(left.withColumn("chance", F.round("chance")))
    whole = settled[0]
    for part in settled[1:]:
        whole = whole.unionByName(part)
    copies = F.when(F.col("size") > 0, F.floor(due) + (F.col("chance") >= 1).cast("long")).otherwise(0)
    return whole.select(F.col("id").alias(id_col), "size", F.col("source").alias(source_col), "source_size", "target", copies.alias("copies"))


def mixed_words(spark, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, the sources
    weighing 1, 2 and 3 in turn."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), (1, 2, 3))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
