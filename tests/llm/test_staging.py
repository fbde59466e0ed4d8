"""Staged tables: written once, read back as they were."""

import os
import tempfile
import time
from pathlib import Path

from stratus.llm.staging import stage


def _shuffle_files(spark) -> set[Path]:
    folders = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return {path for folder in folders.split(",") for path in Path(folder).glob("blockmgr-*/*/shuffle_*.data")}


def test_a_staged_table_leaves_no_shuffles(spark):
    before = _shuffle_files(spark)
    rows = spark.range(1000).repartition(7)
    rows.write.format("noop").mode("overwrite").save()
    kept = _shuffle_files(spark)
    assert kept - before  # where this test looks, a plain write leaves its shuffle
    staged = stage(rows, "numbers")
    for _ in range(50):  # files go in the background
        if not _shuffle_files(spark) - kept:
            break
        time.sleep(0.2)
    assert not _shuffle_files(spark) - kept
    assert sorted(r.id for r in staged.collect()) == list(range(1000)) == sorted(r.id for r in rows.collect())
