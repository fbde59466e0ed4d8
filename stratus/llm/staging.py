"""Intermediate tables in the cluster's shared folder.

A staged table is written once and read by every later step, so a lost
executor costs only its running tasks and no step is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratus.session import new_run_folder

# Nothing reads a write's shuffles after it; freed at once, they don't add up.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new shared folder and return it read back."""
    spark = df.sparkSession
    folder = new_run_folder(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)
