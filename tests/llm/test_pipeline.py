"""The corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch_dir):
    rng = random.Random(17)

    def prose(n):
        return " ".join("".join(rng.choices("etaoinsrh", k=rng.randint(2, 8))) for _ in range(n))

    texts = [prose(rng.randint(20, 90)) for _ in range(300)]
    texts = [t.upper().replace(" ", "!! ") if i % 5 == 1 else t for i, t in enumerate(texts)]
    item, passage = prose(30), prose(120)
    texts += [texts[0], item + " " + prose(20), prose(50) + passage, passage + prose(60), None, ""]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 1), 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    columns = docs.columns
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, scratch_dir)
        assert docs.columns == columns, name
    done = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = {i for r in done for i in r.doc_ids}
    assert {i for i in range(300) if i % 5 != 1} <= ids
    assert not ids & ({i for i in range(300) if i % 5 == 1} | {300, 301})
    assert not any(passage in t for r in done for t in r.texts)
