"""Operators on the stored position history (one row per vehicle sighting).

A vehicle is ``(provider_id, vehicle_id)``: feeds of different providers may reuse
ids. Rows of one vehicle are ordered by ``ts`` and then ``obs_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import Settings
from fleetlens.operators.sequence import with_neighbors

KEY = ["provider_id", "vehicle_id"]
ORDER = ["ts", "obs_id"]
OBS_COLUMNS = ["obs_id", "vehicle_id", "provider_id", "ts", "lat", "lon"]


def repair_swapped_coordinates(obs: DataFrame, settings: Settings = Settings(), flag: str | None = "swapped") -> DataFrame:
    """Exchange latitude and longitude where the longitude is implausibly large.

    Idempotent: a repaired row has a latitude-sized longitude afterwards.
    """
    swapped = F.col("lon") > F.lit(settings.swap_lon_above)
    extra = [F.coalesce(swapped, F.lit(False)).alias(flag)] if flag else []
    cols = [F.when(swapped, F.col("lon")).otherwise(F.col("lat")).alias("lat") if c == "lat"
            else F.when(swapped, F.col("lat")).otherwise(F.col("lon")).alias("lon") if c == "lon"
            else F.col(c) for c in obs.columns]
    return obs.select(*cols, *extra)


def deduplicate_observations(obs: DataFrame) -> DataFrame:
    """One row per vehicle and poll time: the row with the lowest ``obs_id``.

    A grouped ``min`` of ``struct(obs_id, ...)`` keeps map-side partial aggregation,
    so a poll stored twice or a placeholder id with many rows per poll never
    concentrates in one task.
    """
    best = F.min(F.struct("obs_id", "lat", "lon")).alias("_b")
    return (obs.groupBy(*KEY, "ts").agg(best)
            .select(F.col("_b.obs_id").alias("obs_id"), "vehicle_id", "provider_id", "ts",
                    F.col("_b.lat").alias("lat"), F.col("_b.lon").alias("lon")))


def compaction_flags(obs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Add ``keep``: true for rows that bound a stationary run.

    A row is kept if it is its vehicle's first or last row, or its exact position
    differs from the previous or next row's.
    """
    n = with_neighbors(obs, KEY, ORDER, ["lat", "lon"], chunk_hours=settings.chunk_hours)
    changed_prev = (F.col("_prev.lat") != F.col("lat")) | (F.col("_prev.lon") != F.col("lon"))
    changed_next = (F.col("_next.lat") != F.col("lat")) | (F.col("_next.lon") != F.col("lon"))
    keep = F.col("_prev").isNull() | F.col("_next").isNull() | changed_prev | changed_next
    return n.withColumn("keep", keep).drop("_prev", "_next")


def compact_observations(obs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep each vehicle's first and last rows and both ends of every stationary run."""
    return compaction_flags(obs, settings).filter("keep").select(*obs.columns)


def advance_compaction(held: DataFrame, new: DataFrame, newest: str | None, idle_days: int, settings: Settings = Settings()) -> DataFrame:
    """Compact the next sightings of a history that arrives in parts.

    ``held`` has the newest row of each vehicle so far and whether it ``bounds`` a move; ``newest`` is the latest time in ``new``.
    The result has the rows that are kept: a row is final once the vehicle's next one
    is known, and the newest are ``open``, to be held for the next part. Vehicles not seen for
    ``idle_days`` are no longer held. If such a vehicle comes back, both ends of the
    gap are kept, which ``compact_observations`` of the kept rows mends. A vehicle with
    a ``late`` row got sightings from before its held one, so its kept rows are not reliable.
    """
    before = F.lit(held.agg(F.max("ts").cast("string")).first()[0]).cast("timestamp_ntz")
    idle = F.expr(f"INTERVAL {int(idle_days)} DAYS")
    # New rows first: Spark then plans both uses of the rows alike when none are held, and reads and shuffles them once.
    rows = new.select(*OBS_COLUMNS, F.lit(None).cast("boolean").alias("bounds")).unionByName(held.select(*OBS_COLUMNS, "bounds"))
    n = with_neighbors(rows, KEY, ORDER, ["lat", "lon"], chunk_hours=settings.chunk_hours)
    first, last = F.col("_prev").isNull(), F.col("_next").isNull()
    from_prev, from_next = [(F.col(f"{side}.lat") != F.col("lat")) | (F.col(f"{side}.lon") != F.col("lon")) for side in ("_prev", "_next")]
    late = F.when(F.col("bounds").isNotNull(), ~first).otherwise(first & F.coalesce(F.col("ts") < before - idle, F.lit(False)))
    n = n.select(*OBS_COLUMNS, F.coalesce("bounds", first | from_prev).alias("bounds"), late.alias("late"),
                 (last & (F.col("ts") >= F.greatest(before, F.lit(newest).cast("timestamp_ntz")) - idle)).alias("open"), (last | from_next).alias("_ends"))
    return n.where("bounds or _ends or late").drop("_ends")


def redundant_observations(obs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Interior rows of stationary runs: the rows compaction drops."""
    return compaction_flags(obs, settings).filter(~F.col("keep")).select(*obs.columns)


def delete_redundant_candidates(obs: DataFrame, limit: int | None = 10, settings: Settings = Settings()) -> DataFrame:
    """Ids of redundant rows, lowest first; at most ``limit`` when bounded."""
    ids = redundant_observations(obs, settings).select("obs_id")
    if limit is None:
        return ids
    return ids.orderBy("obs_id").limit(limit)


def delete_rows(obs: DataFrame, ids: DataFrame) -> DataFrame:
    """The history without the listed ``obs_id`` values (anti join)."""
    return obs.join(ids.select("obs_id"), on="obs_id", how="left_anti")


def validate_observations(obs: DataFrame, providers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check NOT NULL, the provider foreign key and unique ids.

    Returns ``(valid, rejected)``; ``rejected`` has every column plus ``reason``:
    ``null_column`` first, then ``unknown_provider``, then ``duplicate_id`` for
    every row whose id occurs more than once.
    """
    any_null = F.lit(False)
    for c in OBS_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    known = providers.select(F.col("provider_id").alias("_pid")).distinct().withColumn("_known", F.lit(True))
    # Repeated ids only: normally none, so the join has next to nothing on this side.
    id_counts = obs.groupBy("obs_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    tagged = (obs.join(known, obs["provider_id"] == known["_pid"], "left")
              .join(id_counts, on="obs_id", how="left")
              .withColumn("reason",
                          F.when(any_null, "null_column")
                          .when(F.col("_known").isNull(), "unknown_provider")
                          .when(F.col("_n") > 1, "duplicate_id")))
    valid = tagged.filter(F.col("reason").isNull()).select(*obs.columns)
    rejected = tagged.filter(F.col("reason").isNotNull()).select(*obs.columns, "reason")
    return valid, rejected


def snapshot_counts(obs: DataFrame) -> DataFrame:
    """Rows (not distinct vehicles) per poll time and provider, newest first."""
    return (obs.groupBy("ts", "provider_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.desc("ts"), "provider_id"))


def history_quality_report(obs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Daily quality counts per provider: rows, swapped axes, outside the box,
    repeated sightings and distinct vehicles."""
    box = settings.city_box
    swapped = F.col("lon") > F.lit(settings.swap_lon_above)
    lat = F.when(swapped, F.col("lon")).otherwise(F.col("lat"))
    lon = F.when(swapped, F.col("lat")).otherwise(F.col("lon"))
    outside = ~(lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max))
    # One pass over the history; rows of one (vehicle, ts) after the first are repeats.
    polls = obs.groupBy(*KEY, "ts").agg(F.count(F.lit(1)).alias("n"), F.count_if(swapped).alias("swapped"),
                                        F.count_if(outside).alias("outside"))
    return (polls.groupBy("provider_id", F.to_date("ts").alias("day"))
            .agg(F.sum("n").alias("n_rows"), F.sum("swapped").alias("n_swapped"), F.sum("outside").alias("n_outside"),
                 F.sum(F.col("n") - 1).alias("n_repeated"), F.count_distinct("vehicle_id").alias("n_vehicles")))


def ordered_history(obs: DataFrame, partitions: int | None = None) -> DataFrame:
    """The history range-partitioned and sorted by vehicle and time.

    Range partitioning keeps files in key order across files and the sort keeps
    it within each file, so reading files in name order yields the global order.
    """
    order = [*KEY, *ORDER]
    parted = obs.repartitionByRange(partitions, *order) if partitions else obs.repartitionByRange(*order)
    return parted.sortWithinPartitions(*order)
