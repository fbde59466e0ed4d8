"""Shards: complete, gapless and near equal in bytes."""

from collections import defaultdict

from pyspark.sql import functions as F

from stratus.llm.sharding import balanced_shards, write_shards


def corpus(spark):
    rows = [(i, "é" * (i * 37 % 211)) for i in range(900)] + [(i, "the same text") for i in range(900, 1400)]
    rows += [(None, None), (None, None), (5000, None), (5001, "")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("clash"))


def test_shards_are_complete_gapless_and_balanced(spark):
    docs = corpus(spark)
    got = balanced_shards(docs, 7).collect()
    assert len(got) == docs.count()
    slots, size = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in got)
    assert sum(size.values()) == sum(len((r.text or "").encode()) + 16 for r in docs.collect())


def test_empty_table_and_fewer_rows_than_shards(spark):
    docs = corpus(spark)
    assert balanced_shards(docs.limit(0), 3).count() == 0
    assert {r.slot for r in balanced_shards(docs.where("doc_id < 2"), 40).collect()} == {0}


def test_written_shards_hold_every_document(spark, scratch_dir):
    docs = corpus(spark).where("doc_id is not null")
    write_shards(docs, f"{scratch_dir}/shards", 4)
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert back.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0
    assert back.count() == docs.count()
