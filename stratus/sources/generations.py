"""Partitioned Parquet tables whose content can be replaced in one step.

A table's files lie in ``<root>/<table>/generation=<g>/<run>=<tag>/<date>=...``.
Appends add run folders to the current generation. Replacing rows writes a new
generation first, and then one small manifest that names the current generation
of every table under the root. So a reader finds all of the old rows or all of
the new ones, also across several tables, and a run that stops part-way changes
nothing. No file is deleted: earlier generations stay on disk, unread, until the
owner of the folder removes them. While a table is replaced or compacted, no one
else may write to it.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

GENERATION = "generation"
MAX_ROWS = 1_000_000  # per file after compaction
_MANIFEST = "table string, generation string, seeded boolean, kept array<string>, version int"
_PARTITION_FOLDER = r"/(generation=[^/]*/[^/]*/[^/]*)/[^/]*$"


@dataclass(frozen=True)
class Content:
    """What a table consists of: its current generation, the partition folders
    of earlier ones that still count, and whether files given from outside do."""

    generation: str = "first"
    seeded: bool = True
    kept: tuple[str, ...] = ()


def read_if_present(spark: SparkSession, schema, base: str, *paths: str) -> DataFrame | None:
    """Parquet folders with a declared schema, or None when there are none."""
    try:
        return spark.read.schema(schema).option("basePath", base).parquet(*paths)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_manifest(spark: SparkSession, root: str) -> tuple[int, dict[str, Content]]:
    """The latest manifest's number, and the content of the tables it names."""
    entries = read_if_present(spark, _MANIFEST, f"{root}/_manifest", f"{root}/_manifest")
    latest = entries.agg(F.max("version")).first()[0] if entries is not None else None
    if latest is None:
        return 0, {}
    rows = entries.where(F.col("version") == latest).collect()
    return latest, {r.table: Content(r.generation, r.seeded, tuple(r.kept)) for r in rows}


def publish(spark: SparkSession, root: str, changed: dict[str, Content]) -> None:
    """Make the given contents current, all at once."""
    latest, known = read_manifest(spark, root)
    rows = [(table, c.generation, c.seeded, list(c.kept)) for table, c in (known | changed).items()]
    entries = spark.createDataFrame(rows, _MANIFEST.rsplit(",", 1)[0])
    entries.coalesce(1).write.mode("error").parquet(f"{root}/_manifest/version={latest + 1}")


@dataclass(frozen=True)
class StoredTable:
    """One table under ``root``, filed by run and date."""

    root: str
    name: str
    schema: T.StructType
    date_column: str
    run_column: str = "run"
    run_type: T.DataType = T.StringType()

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"

    def content(self, spark: SparkSession) -> Content:
        return read_manifest(spark, self.root)[1].get(self.name, Content())

    def read(self, spark: SparkSession, content: Content | None = None) -> DataFrame | None:
        """The stored rows with run and date, or None before the first write."""
        content = content or self.content(spark)
        schema = T.StructType(list(self.schema.fields))
        schema = schema.add(GENERATION, "string").add(self.run_column, self.run_type).add(self.date_column, "date")
        return read_if_present(spark, schema, self.folder, f"{self.folder}/{GENERATION}={content.generation}", *(f"{self.folder}/{k}" for k in content.kept))

    def write(self, rows: DataFrame, run, content: Content, **options) -> None:
        """Write rows, which hold the date column, as those of ``run``."""
        path = f"{self.folder}/{GENERATION}={content.generation}/{self.run_column}={run}"
        rows.write.mode("overwrite").options(**options).partitionBy(self.date_column).parquet(path)

    def files(self, spark: SparkSession, stored: DataFrame | None = None) -> DataFrame:
        """Rows per date and file, leaving out files without rows. Pass the
        ``stored`` rows when they are at hand, so their folders aren't listed again."""
        path = F.col("_metadata.file_path")
        stored = stored if stored is not None else self.read(spark)
        return stored.select(self.date_column, path.alias("file")).groupBy(self.date_column, "file").agg(F.count("*").alias("rows"))

    def compact(self, spark: SparkSession, run, max_rows: int = MAX_ROWS, merge: Callable[[DataFrame], DataFrame] | None = None) -> dict[dt.date | None, int]:
        """Merge the files of each date into one, or into files of at most
        ``max_rows`` rows. Dates that are compact already keep their files.
        ``merge`` may drop rows that later ones replace. Returns the dates that
        were merged, each with the number of files that it had."""
        content = self.content(spark)
        stored = self.read(spark, content)
        if stored is None:
            return {}
        files = self.files(spark, stored).withColumn("folder", F.regexp_extract("file", _PARTITION_FOLDER, 1))
        dates = files.groupBy(self.date_column).agg(
            F.sum("rows").alias("rows"), F.count("*").alias("files"), F.max("rows").alias("longest"), F.collect_set("folder").alias("folders")
        ).collect()
        scattered = [d for d in dates if d.longest > max_rows or d.files > (1 if d.rows <= max_rows else 2 * math.ceil(d.rows / max_rows))]
        if not scattered:
            return {}
        kept = {folder for d in dates if d not in scattered for folder in d.folders}
        parts = spark.createDataFrame([(d[0], math.ceil(d.rows / max_rows)) for d in scattered], f"day date, parts int")
        days = [d[0] for d in scattered if d[0] is not None]
        date = F.col(self.date_column)
        rows = stored.where(date.isin(days) | (date.isNull() if len(days) < len(scattered) else F.lit(False)))
        rows = (merge(rows) if merge else rows).select(*self.schema.fieldNames(), date)
        # A date of several files is dealt evenly; one per calendar day at most is broadcast.
        dealt = rows.join(F.broadcast(parts), date.eqNullSafe(F.col("day"))).withColumn("part", F.pmod(F.xxhash64(*self.schema.fieldNames()), "parts"))
        merged = replace(content, generation=uuid.uuid4().hex, kept=tuple(sorted(kept)))
        self.write(dealt.repartition(self.date_column, "part").drop("day", "parts", "part"), run, merged, maxRecordsPerFile=max_rows)
        publish(spark, self.root, {self.name: merged})
        return {d[0]: d.files for d in scattered}
