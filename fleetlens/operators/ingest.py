"""Appending new sightings and merging station listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.calendar import ntz_literal
from fleetlens.operators.history import OBS_COLUMNS

KEY_TS = ["provider_id", "vehicle_id", "ts"]


def new_sightings(items: DataFrame, providers: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed items into new rows and quarantined items.

    Accepted items of a known provider are reduced to one per (provider, vehicle,
    poll time): the lowest ``payload_id``, then the first in document order. Keys
    already stored are dropped, so replaying a landing adds nothing. Returns
    ``(new_rows, rejected)``; new rows lack ``obs_id`` (see ``assign_ids``) and have
    ``payload_id`` and ``pos``, which say where they come from.
    """
    known = providers.select("provider_id").distinct()
    tagged = (items.join(known.withColumn("_known", F.lit(True)), "provider_id", "left")
              .withColumn("reason", F.coalesce(F.col("reason"),
                                                F.when(F.col("_known").isNull(), F.lit("unknown_provider")))))
    ok = tagged.filter(F.col("reason").isNull())
    best = (ok.groupBy(*KEY_TS).agg(F.min(F.struct("payload_id", "pos", "lat", "lon")).alias("_b"))
            .select(*KEY_TS, "_b.*"))
    # Only stored rows within the batch's poll times can collide: the range filter
    # reaches the history scan (row-group statistics, date partitions).
    lo, hi = ok.agg(F.min("ts"), F.max("ts")).first()
    stored = history.select(*KEY_TS)
    if lo is not None:
        stored = stored.filter(F.col("ts").between(ntz_literal(lo), ntz_literal(hi)))
    fresh = best.join(stored, KEY_TS, "left_anti")
    rejected = tagged.filter(F.col("reason").isNotNull()).drop("_known")
    return fresh, rejected


def lowest_versions(versions: DataFrame) -> DataFrame:
    """One row per sighting of several ``versions``: the position from the lowest ``payload_id``, then the
    first in document order, under the sighting's first id."""
    best = F.min(F.struct("payload_id", "pos", "lat", "lon")).alias("_b")
    return versions.groupBy(*KEY_TS).agg(F.min("obs_id").alias("obs_id"), best).select("*", "_b.*").select(*OBS_COLUMNS)


def earlier_versions(fresh: DataFrame, versions: DataFrame) -> DataFrame:
    """The rows of ``fresh`` that ``versions`` lacks, or has from a higher ``payload_id`` only."""
    lo, hi = fresh.agg(F.min("ts"), F.max("ts")).first()
    if lo is None:
        return fresh
    version = F.struct("payload_id", "pos")
    known = versions.filter(F.col("ts").between(ntz_literal(lo), ntz_literal(hi))).groupBy(*KEY_TS).agg(F.min(version).alias("_known"))
    return (fresh.join(known, KEY_TS, "left").where(F.col("_known").isNull() | (version < F.col("_known")))
            .select(*fresh.columns))


def assign_ids(fresh: DataFrame, history: DataFrame, *keep: str) -> DataFrame:
    """Give new rows ids above every stored id; columns ``keep`` stay with them.

    ``fresh`` must be materialised (checkpointed) first so its partitioning and
    row order, and therefore ``monotonically_increasing_id``, are stable.
    """
    top = history.agg(F.coalesce(F.max("obs_id"), F.lit(0)).alias("m")).first()["m"]
    return fresh.withColumn("obs_id", F.lit(int(top) + 1) + F.monotonically_increasing_id()).select(*OBS_COLUMNS, *keep)


def merge_stations(stations: DataFrame, listings: DataFrame) -> DataFrame:
    """Merge listings into the station table.

    Known stations keep every column except ``last_listed``, which becomes the
    later of the stored value and the latest listing. New stations take first and
    last listing times and the attributes of their earliest listing (ties: lowest
    ``payload_id``, then document order). Unlisted stations stay as they are.
    The merge is idempotent: merging the same listings again changes nothing.
    """
    ok = listings.filter(F.col("reason").isNull())
    agg = ok.groupBy("station_id").agg(
        F.min(F.struct("listed_at", "payload_id", "pos", "lat", "lon", "name", "short_name", "capacity")).alias("_f"),
        F.max("listed_at").alias("_last"))
    s = stations.alias("s")
    j = s.join(agg.alias("l"), "station_id", "full_outer")
    known = F.col("s.first_listed").isNotNull() | F.col("s.lat").isNotNull()
    pick = lambda stored, new: F.when(known, F.col(f"s.{stored}")).otherwise(F.col(f"l._f.{new}"))
    return j.select(
        "station_id",
        pick("lat", "lat").alias("lat"), pick("lon", "lon").alias("lon"),
        F.when(known, F.col("s.first_listed")).otherwise(F.col("l._f.listed_at")).alias("first_listed"),
        F.when(known, F.greatest(F.col("s.last_listed"), F.col("l._last"))).otherwise(F.col("l._last")).alias("last_listed"),
        pick("name", "name").alias("name"), pick("short_name", "short_name").alias("short_name"),
        pick("capacity", "capacity").alias("capacity"))
