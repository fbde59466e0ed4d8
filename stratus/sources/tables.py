"""The pipeline's tables as Parquet folders.

A table is the union of read-only stored files it was seeded with (for
example tables exported by an earlier system) and the folder this warehouse
appends to. Each append lands in its own ``run=<tag>`` sub-folder,
partitioned below that by the table's date column. Writing a tag again
replaces only that tag's files, so a replayed write never duplicates rows,
and a run can read back exactly the rows it added. Whole tables are replaced
through a manifest (see ``generations``); the next read gives the new rows only.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.timefns import event_time, instant_to_utc_wall
from stratus.schemas import PARTITION_COLUMN, TABLE_SCHEMAS
from stratus.sources.generations import GENERATION, MAX_ROWS, Content, StoredTable, publish

RUN_COLUMN = "run"


def partition_value(table: str) -> Column:
    """The date a stored row is filed under."""
    if table in ("raw_weather", "fetch_failures"):
        return F.to_date(F.col("fetched_at"))
    if table == "clean_weather":
        return F.to_date(F.col("observed_at"))
    if table == "weather_3day_agg":
        return F.to_date(instant_to_utc_wall("window_end"))
    if table == "rejects":
        return F.to_date(instant_to_utc_wall("rejected_at"))
    raise KeyError(table)


def stored_schema(table: str) -> T.StructType:
    """Declared columns plus what the warehouse stores with them."""
    schema = TABLE_SCHEMAS[table]
    fields = list(schema.fields)
    if table == "clean_weather":
        fields.append(T.StructField("observed_at", T.TimestampNTZType()))
    return T.StructType(fields)


def read_declared(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one stored Parquet path with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def new_run_tag(now: dt.datetime | None = None) -> str:
    """A sortable, unique tag for one write."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


@dataclass
class Warehouse:
    """Table locations: ``root`` holds appended tables, ``seeds`` maps a
    table name to stored read-only Parquet paths that are part of it."""

    root: str
    seeds: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def over(cls, root: str, data_dir: str, tables=None) -> "Warehouse":
        """A warehouse seeded with ``<data_dir>/<table>.parquet`` files."""
        names = tables or ("locations", "raw_weather", "clean_weather", "fetch_responses", "weather_3day_agg")
        return cls(root=root.rstrip("/"), seeds={t: [f"{data_dir.rstrip('/')}/{t}.parquet"] for t in names})

    def stored(self, table: str) -> StoredTable:
        """The folder that this warehouse appends a table's rows to."""
        return StoredTable(self.root, table, stored_schema(table), PARTITION_COLUMN[table])

    # -- reading -----------------------------------------------------------------

    def _own(self, spark: SparkSession, table: str, content: Content | None = None) -> DataFrame | None:
        if table not in PARTITION_COLUMN:
            return None
        own = self.stored(table).read(spark, content)
        return own.drop(GENERATION) if own is not None else None

    def read(self, spark: SparkSession, table: str, with_stored: bool = False) -> DataFrame:
        """The whole table with its declared columns. ``with_stored`` keeps
        the stored extras (``observed_at``, the partition date and the run)."""
        parts = []
        content = self.stored(table).content(spark) if table in PARTITION_COLUMN else Content()
        for path in self.seeds.get(table, []) if content.seeded else []:
            seed = read_declared(spark, path, table)
            if with_stored:
                seed = _with_stored_columns(seed, table)
            parts.append(seed)
        own = self._own(spark, table, content)
        if own is not None:
            parts.append(own if with_stored else own.select(*TABLE_SCHEMAS[table].fieldNames()))
        if not parts:
            raise FileNotFoundError(f"table {table} has no stored data under {self.root}")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_excluding(self, spark: SparkSession, table: str, tag: str) -> DataFrame:
        """The table without the rows of write ``tag``; partition pruning
        keeps those files unread, so the tag can be rewritten safely."""
        df = self.read(spark, table, with_stored=True)
        return df.where(F.col(RUN_COLUMN).isNull() | (F.col(RUN_COLUMN) != tag))

    def stage(self, spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result once and read it back, cutting its
        lineage so later steps neither recompute nor re-read its inputs."""
        path = f"{self.root}/_staging/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def read_appended(self, spark: SparkSession, table: str) -> DataFrame:
        """Every row this warehouse appended, without the seeded rows."""
        own = self._own(spark, table)
        if own is None:
            raise FileNotFoundError(self.stored(table).folder)
        return own.drop(RUN_COLUMN)

    def read_run(self, spark: SparkSession, table: str, tag: str) -> DataFrame:
        """Exactly the rows one tagged write added."""
        own = self._own(spark, table)
        if own is None:
            raise FileNotFoundError(self.stored(table).folder)
        return own.where(F.col(RUN_COLUMN) == tag).drop(RUN_COLUMN)

    # -- writing -----------------------------------------------------------------

    def create_tables(self, spark: SparkSession, tables=None) -> None:
        """Create each appendable table's folder, empty, if it is absent."""
        for table in tables or PARTITION_COLUMN:
            if self._own(spark, table) is not None:
                continue
            empty = spark.createDataFrame([], stored_schema(table))
            self.append(empty, table, tag="created")

    def append(self, df: DataFrame, table: str, tag: str) -> str:
        """Write ``df`` as the rows of write ``tag``; writing a tag again
        replaces that tag's rows only. Returns the tag."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", tag):
            raise ValueError(f"bad run tag {tag!r}")
        stored = self.stored(table)
        stored.write(_filed(df, table), tag, stored.content(df.sparkSession))
        return tag

    def replace(self, spark: SparkSession, tables: dict[str, DataFrame], tag: str = "replaced") -> None:
        """Make the given rows the whole content of their tables, all in one
        step. They may be computed from the tables that they replace."""
        new = {}
        for table, rows in tables.items():
            new[table] = Content(generation=new_run_tag(), seeded=False)
            self.stored(table).write(_filed(rows, table).hint("rebalance", PARTITION_COLUMN[table]), tag, new[table], maxRecordsPerFile=MAX_ROWS)
        publish(spark, self.root, new)

    def compact(self, spark: SparkSession, table: str, max_rows: int = MAX_ROWS) -> dict[dt.date | None, int]:
        """Merge the small files that appends leave behind; no row changes.
        Returns the merged dates with the number of files that each had."""
        return self.stored(table).compact(spark, f"compacted-{new_run_tag()}", max_rows)


def _filed(df: DataFrame, table: str) -> DataFrame:
    """The columns to store, with the date that the rows are filed under."""
    return df.select(*stored_schema(table).fieldNames()).withColumn(PARTITION_COLUMN[table], partition_value(table))


def _with_stored_columns(df: DataFrame, table: str) -> DataFrame:
    """Derive, for seeded rows, the extras the warehouse stores itself."""
    if table == "clean_weather":
        df = df.withColumn("observed_at", event_time("last_updated"))
    if table in PARTITION_COLUMN:
        df = df.withColumn(RUN_COLUMN, F.lit(None).cast("string"))
        df = df.withColumn(PARTITION_COLUMN[table], partition_value(table))
    return df
