"""Jobs counting the fleet, parked bikes and trips in progress at sampling instants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.summary import median
from fleetlens.operators import occupancy as occ
from fleetlens.operators import trips as tr
from fleetlens.plans import stages

#: June, the month that the yearly comparison looks at.
STUDY_PERIOD = (datetime(2026, 6, 1), datetime(2026, 7, 1))


def daily_available_fleet_of(available: DataFrame) -> DataFrame:
    out = occ.fleet_at_ticks(available, occ.DAY_US, closed_end=True)
    return out.select("tick_ts", "provider_id", F.col("n").alias("n_vehicles"))


def median_available_fleet_of(daily: DataFrame) -> DataFrame:
    return daily.groupBy("provider_id").agg(median("n_vehicles").alias("median_vehicles"))


def _routed(spark, root):
    """Segments with road distances, computed once for fleet, trips and ticks."""
    return stages.materialize(stages.routed(spark, root).drop("geometry"))


def daily_available_fleet(spark: SparkSession, root: str, routed: DataFrame | None = None) -> DataFrame:
    """Distinct vehicles in any mode at daily instants (closed end), per provider and total."""
    routed = routed if routed is not None else _routed(spark, root)
    return daily_available_fleet_of(tr.without_long_trips(routed))


def median_available_fleet(spark: SparkSession, root: str, routed: DataFrame | None = None) -> DataFrame:
    """Median daily available fleet per provider and in total: the utilisation denominator."""
    return median_available_fleet_of(daily_available_fleet(spark, root, routed))


def hourly_parked_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Parked, rentable vehicles at hourly instants (open end) with calendar keys."""
    avail = tr.without_long_trips(_routed(spark, root))
    parked = avail.filter(F.col("mode") == "accessible")
    out = occ.fleet_at_ticks(parked, occ.HOUR_US, closed_end=False, bounds_from=avail)
    out = out.select("tick_ts", "provider_id", F.col("n").alias("n_vehicles"))
    return occ.with_tick_calendar(out)


def utilization_of(trips: DataFrame, medians: DataFrame) -> DataFrame:
    """``trips`` in progress at hourly instants, as a share of the median fleet in ``medians``."""
    in_use = occ.fleet_at_ticks(trips, occ.HOUR_US, closed_end=False)
    med = medians.withColumnRenamed("provider_id", "_p")
    return (in_use.join(med, in_use["provider_id"].eqNullSafe(med["_p"]), "left")
            .select("tick_ts", "provider_id", F.hour("tick_ts").alias("dhour"),
                    F.col("n").alias("n_in_use"), F.col("median_vehicles").alias("fleet_median"),
                    F.try_divide(F.col("n"), F.col("median_vehicles")).alias("rate")))


def utilization_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of the median available fleet on a clean trip at each hourly instant."""
    routed = _routed(spark, root)
    return utilization_of(stages.clean_of(routed), median_available_fleet(spark, root, routed))


def utilization_summary(rates: DataFrame) -> DataFrame:
    """Spread of the hourly rates per provider and in total; a group has as many rows as the period has hours."""
    rate = F.col("rate")
    quartiles = F.percentile(rate, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    out = rates.groupBy("provider_id").agg(F.count(F.lit(1)).alias("n_ticks"), F.avg(rate).alias("mean"), F.stddev_samp(rate).alias("std"),
                                           F.min(rate).alias("min"), quartiles, F.max(rate).alias("max"))
    return out.select("provider_id", "n_ticks", "mean", "std", "min", *[F.get("q", F.lit(k)).alias(p) for k, p in enumerate(("p25", "p50", "p75"))], "max")


def study_period_utilization(spark: SparkSession, root: str, start: datetime = STUDY_PERIOD[0], end: datetime = STUDY_PERIOD[1]) -> DataFrame:
    """How strongly the fleet is used in a study period: the spread of its hourly utilisation.

    Trips that start exactly at either end are left out. The fleet is the median of the
    whole history, so that periods can be compared.
    """
    routed = _routed(spark, root)
    trips = stages.materialize(tr.within_period(stages.clean_of(routed), start, end, closed="neither"))
    return utilization_summary(utilization_of(trips, median_available_fleet(spark, root, routed)))


def hourly_utilization_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean utilisation per hour of day, per provider and in total."""
    return (utilization_rate(spark, root).groupBy("dhour", "provider_id")
            .agg(F.avg("rate").alias("mean_rate")))


def concurrent_public_trips(spark: SparkSession, root: str) -> DataFrame:
    """Public trips in progress at each hourly instant (open end), zero ticks kept."""
    trips = stages.materialize(stages.public_trips(spark, root))
    out = occ.fleet_at_ticks(trips, occ.HOUR_US, closed_end=False, key=("trip_id",), by_provider=False)
    return out.select("tick_ts", F.hour("tick_ts").alias("dhour"), F.col("n").alias("n_trips"))


def concurrency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean public trips in progress per hour of day."""
    return concurrent_public_trips(spark, root).groupBy("dhour").agg(F.avg("n_trips").alias("mean_trips"))


def daily_used_share(spark: SparkSession, root: str) -> DataFrame:
    """Median vehicles used per day over the median available fleet (total)."""
    routed = _routed(spark, root)
    trips = stages.clean_of(routed)
    used = (trips.select(F.to_date("start_ts").alias("day"), "provider_id", "vehicle_id").distinct()
            .groupBy("day").agg(F.count(F.lit(1)).alias("used")))
    med_used = used.agg(median("used").alias("median_used"))
    fleet = median_available_fleet(spark, root, routed).filter(F.col("provider_id").isNull()) \
        .select(F.col("median_vehicles").alias("fleet_median"))
    fleet_median = fleet.agg(F.max("fleet_median")).scalar()
    return med_used.select("median_used", fleet_median.alias("fleet_median"),
                           F.try_divide(F.col("median_used"), fleet_median).alias("share"))


def daily_utilization_rate(spark: SparkSession, root: str) -> DataFrame:
    """Hourly vehicles on a clean trip divided by the fleet available on the same day.

    The day's fleet is the daily available-fleet count at the daily instant that
    falls on the tick's calendar date (per provider and in total); ticks on days
    without a daily instant get a NULL rate.
    """
    routed = _routed(spark, root)
    trips = stages.clean_of(routed)
    in_use = occ.fleet_at_ticks(trips, occ.HOUR_US, closed_end=False)
    daily = daily_available_fleet(spark, root, routed).select(
        F.to_date("tick_ts").alias("day"), F.col("provider_id").alias("_p"), F.col("n_vehicles").alias("day_fleet"))
    j = in_use.join(daily, (F.to_date(in_use["tick_ts"]) == daily["day"]) & in_use["provider_id"].eqNullSafe(daily["_p"]), "left")
    return j.select("tick_ts", "provider_id", F.hour("tick_ts").alias("dhour"), F.col("n").alias("n_in_use"),
                    "day_fleet", F.try_divide(F.col("n"), F.col("day_fleet")).alias("rate"))
