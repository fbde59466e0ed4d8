"""Means of temperature over event time.

Every rollup weights each observed clock hour equally: readings are first
averaged per location and hour (repeats included, empty hours skipped), then
those hourly means are averaged. Work is always reduced to one row per
location and hour (or finer) before anything is exploded, windowed or
joined, so a location holding a large share of the readings never lands
whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.ids import snapshot_id
from stratus.session import shared_folder
from stratus.functions.timefns import (
    as_utc,
    day_floor,
    event_date_prefix_filter,
    event_time,
    hour_floor,
    instant_literal,
    instant_to_utc_wall,
    local_to_utc,
    ntz_literal,
    utc_wall_to_instant,
)

LOOKBACK_DAYS = 3


def with_observed_at(clean: DataFrame) -> DataFrame:
    """Ensure an ``observed_at`` column: stored tables carry it, other inputs
    get it parsed from ``last_updated``."""
    if "observed_at" in clean.columns:
        return clean
    return clean.withColumn("observed_at", event_time("last_updated"))


def observations(clean: DataFrame, source_tz: str | None = None, since: dt.datetime | None = None,
                 until: dt.datetime | None = None) -> DataFrame:
    """``(location, observed_at, temp_f)`` for rows with an event time.

    With ``source_tz`` local wall times are converted to UTC first. With
    ``since`` only rows at or after that UTC time are kept; a date-prefix
    test on the raw text is added so Parquet can skip row groups. ``until``
    keeps only rows before that UTC time, in the same way.
    """
    if until is not None:
        next_day = (until + dt.timedelta(days=2 if source_tz else 1)).date()
        if "last_updated" in clean.columns:
            clean = clean.where(F.col("last_updated") < F.lit(next_day.isoformat()))
        if "observed_date" in clean.columns:
            clean = clean.where(F.col("observed_date") < F.lit(next_day))
    if since is not None:
        # Sound pre-filters that reach the scan: parseable text starts with
        # its date, and stored rows are filed under their event date.
        slack = dt.timedelta(days=1) if source_tz else dt.timedelta(0)
        if "last_updated" in clean.columns:
            clean = clean.where(event_date_prefix_filter("last_updated", since - slack))
        if "observed_date" in clean.columns:
            clean = clean.where(F.col("observed_date") >= F.lit((since - slack).date()))
    obs = with_observed_at(clean).select("location", "observed_at", "temp_f")
    if source_tz:
        obs = obs.withColumn("observed_at", local_to_utc("observed_at", source_tz))
    obs = obs.where(F.col("observed_at").isNotNull())
    if since is not None:
        obs = obs.where(F.col("observed_at") >= ntz_literal(since))
    if until is not None:
        obs = obs.where(F.col("observed_at") < ntz_literal(until))
    return obs


def hourly_sums(obs: DataFrame) -> DataFrame:
    """``(location, hour, temp_sum, readings)`` per location and clock hour."""
    return obs.groupBy("location", hour_floor("observed_at").alias("hour")).agg(
        F.sum("temp_f").alias("temp_sum"), F.count("temp_f").alias("readings")
    )


def hourly_mean(clean: DataFrame, source_tz: str | None = None) -> DataFrame:
    """Mean ``temp_f`` per location and clock hour of event time:
    ``(location, hour, hourly_avg)``."""
    return hourly_sums(observations(clean, source_tz)).select(
        "location", "hour", (F.col("temp_sum") / F.col("readings")).alias("hourly_avg")
    )


def _mean_of_hourly(hourly: DataFrame, keys: list[str]) -> DataFrame:
    return hourly.groupBy(*keys).agg(F.avg("hourly_avg").alias("avg_temp_f"))


def trailing_filter(clean: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Clean rows with event time at or after ``as_of`` minus the lookback,
    inclusive and with no upper bound; adds ``observed_at``."""
    cutoff = as_utc(as_of) - dt.timedelta(days=lookback_days)
    if "observed_at" not in clean.columns:
        clean = clean.where(event_date_prefix_filter("last_updated", cutoff))
    return with_observed_at(clean).where(F.col("observed_at") >= ntz_literal(cutoff))


def three_day_mean(
    clean: DataFrame,
    as_of,
    lookback_days: int = LOOKBACK_DAYS,
    bounded: bool = False,
    source_tz: str | None = None,
) -> DataFrame:
    """Each location's mean of hourly mean ``temp_f`` over event times at or
    after ``as_of`` minus the lookback: ``(location, avg_temp_f)``.

    The cutoff is inclusive and there is no upper bound unless ``bounded``
    drops readings at or after ``as_of``. ``source_tz`` converts local wall
    times to UTC before filtering and bucketing. Locations without readings
    get no row.
    """
    as_of = as_utc(as_of)
    cutoff = as_of - dt.timedelta(days=lookback_days)
    obs = observations(clean, source_tz, since=cutoff, until=as_of if bounded else None)
    hourly = hourly_sums(obs).withColumn("hourly_avg", F.col("temp_sum") / F.col("readings"))
    return _mean_of_hourly(hourly, ["location"])


def stamp_window(means: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Label a run's means with its window: ``(location, window_start,
    window_end, avg_temp_f)``, bounds as instants."""
    as_of = as_utc(as_of)
    return means.select(
        "location",
        instant_literal(as_of - dt.timedelta(days=lookback_days)).alias("window_start"),
        instant_literal(as_of).alias("window_end"),
        F.col("avg_temp_f"),
    )


def as_snapshots(stamped: DataFrame, aggregated_at) -> DataFrame:
    """Stamped means as snapshot rows with deterministic ids."""
    return stamped.select(
        snapshot_id("location", "window_end").alias("id"),
        "location", "window_start", "window_end", "avg_temp_f",
        instant_literal(as_utc(aggregated_at)).alias("aggregated_at"),
    )


def rolling_history(clean: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The mean of hourly means over ``[end - lookback, end)`` for every UTC
    midnight ``end`` whose window holds readings, per location, in one pass.

    An hour falls in exactly the windows ending on the ``lookback`` midnights
    after it, so each hourly mean is fanned out to those ends and averaged.
    """
    hourly = hourly_sums(observations(clean)).withColumn("hourly_avg", F.col("temp_sum") / F.col("readings"))
    day = day_floor("hour")
    ends = F.array(*[F.timestamp_add("DAY", F.lit(k), day) for k in range(1, lookback_days + 1)])
    fanned = hourly.select("location", "hourly_avg", F.explode(ends).alias("window_end"))
    out = _mean_of_hourly(fanned, ["location", "window_end"])
    return out.select(
        "location",
        F.timestamp_add("DAY", F.lit(-lookback_days), F.col("window_end")).alias("window_start"),
        "window_end",
        "avg_temp_f",
    )


def _known_from(processed_at: str = "processed_at"):
    """First UTC midnight at or after an instant, as a zoneless time."""
    wall = instant_to_utc_wall(processed_at)
    day = day_floor(wall)
    return F.when(wall == day, day).otherwise(F.timestamp_add("DAY", F.lit(1), day))


def _hourly_by_known_day(clean: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """``(location, hour, known_from, temp_sum, readings)``: readings grouped
    by the first midnight at which they had been cleaned. ``since`` lets the
    scan skip readings of earlier days."""
    if since is not None and "last_updated" in clean.columns:
        clean = clean.where(event_date_prefix_filter("last_updated", since))
    if since is not None and "observed_date" in clean.columns:
        clean = clean.where(F.col("observed_date") >= F.lit(since.date()))
    obs = with_observed_at(clean).select("location", "observed_at", "temp_f", "processed_at")
    obs = obs.where(F.col("observed_at").isNotNull() & F.col("processed_at").isNotNull())
    return obs.groupBy(
        "location", hour_floor("observed_at").alias("hour"), _known_from().alias("known_from")
    ).agg(F.sum("temp_f").alias("temp_sum"), F.count("temp_f").alias("readings"))


def _means_from_fanned(fanned: DataFrame) -> DataFrame:
    """Hourly then per-window means from ``(location, window_end, hour,
    temp_sum, readings)`` pieces."""
    hourly = fanned.groupBy("location", "window_end", "hour").agg(
        (F.sum("temp_sum") / F.sum("readings")).alias("hourly_avg")
    )
    return _mean_of_hourly(hourly, ["location", "window_end"])


def rolling_history_as_known(clean: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rolling history as it could have been known at each midnight: a
    reading counts for window end ``end`` only when its ``processed_at`` is
    at or before ``end``."""
    pieces = _hourly_by_known_day(clean)
    day = day_floor("hour")
    ends = F.array(*[F.timestamp_add("DAY", F.lit(k), day) for k in range(1, lookback_days + 1)])
    fanned = pieces.select("location", "hour", "known_from", "temp_sum", "readings",
                           F.explode(ends).alias("window_end"))
    fanned = fanned.where(F.col("known_from") <= F.col("window_end"))
    out = _means_from_fanned(fanned)
    return out.select(
        "location",
        F.timestamp_add("DAY", F.lit(-lookback_days), F.col("window_end")).alias("window_start"),
        "window_end",
        "avg_temp_f",
    )


def backfill_means(
    clean: DataFrame,
    first_end,
    last_end,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """What the daily run would have computed at each UTC midnight from
    ``first_end`` to ``last_end``: readings cleaned by then with event time
    at or after the midnight minus the lookback, no upper bound.
    Returns ``(location, window_end, avg_temp_f)`` with a zoneless end."""
    first_end, last_end = as_utc(first_end), as_utc(last_end)
    pieces = _hourly_by_known_day(clean, since=first_end - dt.timedelta(days=lookback_days))
    lo = F.greatest(F.col("known_from"), ntz_literal(first_end))
    hi = F.least(F.timestamp_add("DAY", F.lit(lookback_days), day_floor("hour")), ntz_literal(last_end))
    ends = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))
    fanned = pieces.select("location", "hour", "temp_sum", "readings", F.explode(ends).alias("window_end"))
    return _means_from_fanned(fanned)


def snapshots_at_ends(means: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Snapshot rows from ``(location, window_end NTZ, avg_temp_f)``; each
    run is stamped at its own window end."""
    end = utc_wall_to_instant("window_end")
    out = means.select(
        "location",
        F.timestamp_add("HOUR", F.lit(-24 * lookback_days), end).alias("window_start"),
        end.alias("window_end"),
        "avg_temp_f",
    )
    return out.select(
        snapshot_id("location", "window_end").alias("id"), "location", "window_start", "window_end",
        "avg_temp_f", F.col("window_end").alias("aggregated_at"),
    )


def snapshot_drift(snapshots: DataFrame, clean: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Each stored snapshot against its window recomputed over today's rows.

    A snapshot ending at ``e`` covers event times at or after ``e`` minus the
    lookback, with no upper bound. Per location, running sums of hourly means
    from the latest hour backwards give every "from this hour on" total at
    once; each snapshot looks up the first full hour after its cutoff and
    adds the part of the cutoff hour it covers (stored runs may end a
    fraction of a second after midnight). Runs one job eagerly to
    checkpoint the per-event-time sums.
    """
    obs = observations(clean)
    # One row per location and distinct event time: bounded by the time span,
    # not by data volume. Both branches below read it, so it is computed once
    # and written to the shared checkpoint folder, which also keeps Catalyst
    # from copying the event-time parse into each branch's scan.
    fine = obs.groupBy("location", "observed_at").agg(
        F.sum("temp_f").alias("temp_sum"), F.count("temp_f").alias("readings")
    ).withColumn("hour", hour_floor("observed_at"))
    shared_folder(fine.sparkSession)
    fine = fine.checkpoint(eager=True)
    hourly = fine.groupBy("location", "hour").agg(
        (F.sum("temp_sum") / F.sum("readings")).alias("hourly_avg")
    )
    backwards = Window.partitionBy("location").orderBy(F.col("hour").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    suffix = hourly.select(
        "location", F.col("hour").alias("t"), F.lit(0).alias("kind"),
        F.sum("hourly_avg").over(backwards).alias("tail_sum"),
        F.count(F.lit(1)).over(backwards).alias("tail_hours"),
        F.lit(None).cast("string").alias("id"),
    )
    snaps = snapshots.select(
        "id", "location", "window_end", F.col("avg_temp_f").alias("stored"),
        F.timestamp_add("DAY", F.lit(-lookback_days), instant_to_utc_wall("window_end")).alias("cutoff"),
    ).withColumn("cut_hour", hour_floor("cutoff"))
    probes = snaps.select(
        "location", F.timestamp_add("HOUR", F.lit(1), F.col("cut_hour")).alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("double").alias("tail_sum"), F.lit(None).cast("long").alias("tail_hours"), "id",
    )
    asof = Window.partitionBy("location").orderBy(F.col("t").desc(), F.col("kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tails = suffix.unionByName(probes).select(
        "id", "kind",
        F.last("tail_sum", ignorenulls=True).over(asof).alias("tail_sum"),
        F.last("tail_hours", ignorenulls=True).over(asof).alias("tail_hours"),
    ).where(F.col("kind") == 1).drop("kind")
    edge = snaps.join(
        fine.withColumnRenamed("hour", "cut_hour"), ["location", "cut_hour"], "inner"
    ).where(F.col("observed_at") >= F.col("cutoff")).groupBy("id").agg(
        (F.sum("temp_sum") / F.sum("readings")).alias("edge_avg")
    )
    joined = snaps.join(tails, "id", "left").join(edge, "id", "left")
    hours = F.coalesce(F.col("tail_hours"), F.lit(0)) + F.when(F.col("edge_avg").isNotNull(), 1).otherwise(0)
    total = F.coalesce(F.col("tail_sum"), F.lit(0.0)) + F.coalesce(F.col("edge_avg"), F.lit(0.0))
    recomputed = F.when(hours > 0, total / hours)
    return joined.select(
        "id", "location", "window_end", "stored", recomputed.alias("recomputed"),
        (recomputed - F.col("stored")).alias("drift"),
    )
