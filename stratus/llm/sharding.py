"""Deals a corpus into contiguous shards of near-equal bytes.

Documents are put in one global order, by the hash of their text and then by
id, so equal texts are neighbours and no source fills a shard of its own.
The order is cut into partitions, each partition's total gives the offset of
the next, and a running sum inside each partition completes the global
prefix sum. Shard boundaries are equal steps of that sum; a document belongs
to the shard that holds its middle byte.

Only ids, sizes and hashes are moved, never texts. Rules for odd rows: a null
text counts as empty; rows without an id sort first among equal texts;
repeated rows each get a slot of their own; an empty table has no shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.staging import stage

ROW_OVERHEAD = 16  # bytes of a record beside its text


def balanced_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``slot`` numbers the documents of a shard from 0 without gaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    dealt = stage(keys.repartitionByRange("text_hash", "id").withColumn("part", F.spark_partition_id()), "shard-keys")

    # One row per partition: what lies before it, and the grand total.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )

    inside = Window.partitionBy("part").orderBy("text_hash", "id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.col("running") - F.col("size") / 2
    placed = (
        dealt.withColumn("running", F.sum("size").over(inside))
        .withColumn("place", F.count("*").over(inside) - 1)
        .join(offsets, "part")
        .select(
            "id", "size", "text_crc32",
            F.least(F.lit(n_shards - 1), F.floor(middle / F.col("all_bytes") * n_shards)).cast("int").alias("shard"),
            (F.col("rows_before") + F.col("place")).alias("position"),
        )
    )
    starts = placed.groupBy("shard").agg(F.min("position").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(  # at most n_shards rows
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - F.col("start")).alias("slot")
    )


def write_shards(docs: DataFrame, folder: str, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents as Parquet, one ``shard=N`` folder per shard.

    Ids must be unique; rows are in slot order within each file.
    """
    plan = balanced_shards(docs, n_shards, id_col, text_col).select(id_col, "shard", "slot")
    placed = docs.join(plan, id_col).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(folder)


def shard_assignment(spark, data_dir: str, n_shards: int = 40) -> DataFrame:
    """The shard and slot of every document of the corpus."""
    placed = balanced_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), n_shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
