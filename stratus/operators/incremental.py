"""Work-queue bookkeeping without in-place updates.

Parquet rows are never updated, so "processed" is not a second write that
could be lost: a raw row counts as processed when it carries its own marker,
when a clean row refers to it, or when it was quarantined as a reject. Every
question here is a scan plus an aggregate or an anti-join keyed on ids,
which spread evenly over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RAW_COLUMNS = ("id", "location", "fetched_at", "processed_at", "payload")

# Largest id set broadcast to executors (about 50 MB of ids); beyond it the
# raw table and the ids are shuffled together instead.
BROADCAST_ROWS = 1_000_000


def small_or_shuffled(ids: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``ids`` marked for broadcast when a count shows at most ``max_rows``
    rows; otherwise unchanged, so the join shuffles both sides. Pass a
    materialised frame (written or checkpointed) so the count is cheap."""
    return F.broadcast(ids) if ids.count() <= max_rows else ids


def distinct_raw(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """One row per raw id, keeping ``columns``.

    Stored copies of a row share its id. Where copies differ, the row with a
    marker wins, then the earliest marker, then the smallest payload text.
    The rows are shuffled once by id and sorted within each partition; ids
    are near-unique, so there is nothing to pre-aggregate and no key is hot.
    Project to the columns a job needs first: leaving out ``payload`` lets
    the scan skip the widest column.
    """
    cols = list(dict.fromkeys(["id", *columns]))
    read = list(dict.fromkeys([*cols, "processed_at"]))
    rank = [F.col("processed_at").isNull(), F.col("processed_at")]
    rank += [F.col(c) for c in ("payload", "location", "fetched_at") if c in cols]
    first = Window.partitionBy("id").orderBy(*rank)
    ranked = raw.select(*read).withColumn("_copy", F.row_number().over(first))
    return ranked.where(F.col("_copy") == 1).select(*cols)


def raw_duplicate_repair(raw: DataFrame) -> DataFrame:
    """The raw table with each stored row once; rerunning changes nothing."""
    return distinct_raw(raw)


def done_ids(raw: DataFrame, clean: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
    """Ids that need no processing: marked in raw, cleaned, or rejected."""
    done = raw.where(F.col("processed_at").isNotNull()).select("id")
    done = done.unionByName(clean.select(F.col("raw_id").alias("id")))
    if rejects is not None:
        done = done.unionByName(rejects.select(F.col("raw_id").alias("id")))
    return done


def unmarked_ids(raw: DataFrame) -> DataFrame:
    """Ids of raw rows without a marker: the candidates for the work queue."""
    return raw.where(F.col("processed_at").isNull()).select("id").distinct()


def pending_ids(raw: DataFrame, clean: DataFrame, rejects: DataFrame | None = None,
                unmarked: DataFrame | None = None) -> DataFrame:
    """Ids of the processing work queue, computed from id columns only.

    Finished ids are first cut down to the unmarked ones, so that a small
    backlog never makes the whole history of ids move. Pass ``unmarked``
    (written out, and marked for broadcast when small) to read it once.
    """
    unmarked = unmarked if unmarked is not None else unmarked_ids(raw)
    finished = done_ids(raw, clean, rejects).join(unmarked, "id", "left_semi")
    return unmarked.join(finished, "id", "left_anti")


def pending_rows(raw: DataFrame, clean: DataFrame, rejects: DataFrame | None = None, columns=RAW_COLUMNS,
                 ids: DataFrame | None = None) -> DataFrame:
    """Distinct raw rows with no marker that no clean row (and, when given,
    no reject) refers to: the processing work queue.

    The queue is first found from id columns alone, so wide rows move only
    when they are pending; pass ``ids`` (for example a broadcast of a
    queue known to be small) to choose how they are fetched. An id whose
    stored copies disagree counts as marked when any copy is, as in
    ``distinct_raw``.
    """
    ids = ids if ids is not None else pending_ids(raw, clean, rejects)
    rows = raw.where(F.col("processed_at").isNull()).join(ids, "id", "left_semi")
    return distinct_raw(rows, columns)


def mark_processed(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Each raw row with its effective marker: its own when set, else the
    earliest time a clean row was written for it, else null."""
    rows = distinct_raw(raw, ("id", "location", "fetched_at", "processed_at"))
    first_clean = clean.groupBy(F.col("raw_id").alias("id")).agg(F.min("processed_at").alias("_cleaned_at"))
    return rows.join(first_clean, "id", "left").select(
        "id", "location", "fetched_at",
        F.coalesce(F.col("processed_at"), F.col("_cleaned_at")).alias("processed_at"),
    )


def clean_duplicate_repair(clean: DataFrame) -> DataFrame:
    """One clean row per raw id: the first written (earliest processed_at,
    then smallest id), all columns copied. One shuffle by raw id."""
    first = Window.partitionBy("raw_id").orderBy(F.col("processed_at"), F.col("id"))
    ranked = clean.withColumn("_copy", F.row_number().over(first))
    return ranked.where(F.col("_copy") == 1).select(*clean.columns)
