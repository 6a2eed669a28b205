"""Jobs computing fleet and trip statistics from the clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import stats as st
from fleetlens.plans import stages


def _clean(spark, root):
    return stages.clean(spark, root)


def fleet_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles with clean trips, per provider and in total."""
    return st.fleet_size(_clean(spark, root))


def vehicle_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Time between each vehicle's first and last clean trip start."""
    return st.vehicle_lifespan(_clean(spark, root))


def distinct_vehicle_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which each vehicle made a clean trip."""
    return st.distinct_vehicle_days(_clean(spark, root))


def trip_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar keys of each clean trip's start."""
    return st.trip_calendar_features(_clean(spark, root))


def hourly_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips per hour of the year, per provider and in total."""
    return st.hourly_trip_counts(_clean(spark, root))


def daily_distance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of metres ridden per day and per provider-day."""
    return st.daily_distance_summary(_clean(spark, root))


def distance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of trip distances overall, without the private provider, per provider."""
    return st.distance_summary(_clean(spark, root))


def duration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of trip durations overall and per provider."""
    return st.duration_summary(_clean(spark, root))


def duration_by_start_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of trip durations per hour of day of the start."""
    return st.duration_by_start_hour(_clean(spark, root))


def speed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of trip speeds."""
    return st.speed_summary(_clean(spark, root))


def daily_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of trips per day, overall and per provider."""
    return st.daily_trip_summary(_clean(spark, root))


def daily_active_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Distribution per provider of vehicles used per day."""
    return st.daily_active_vehicles(_clean(spark, root))


def trips_per_hour_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution per provider of trips in each non-empty clock hour."""
    return st.trips_per_hour_summary(_clean(spark, root))


def trips_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Distribution per provider of trips per vehicle."""
    return st.trips_per_vehicle(_clean(spark, root))


def trips_per_vehicle_day(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of trips per vehicle and active day, per provider and overall."""
    return st.trips_per_vehicle_day(_clean(spark, root))


def provider_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Volume, fleet, distance, duration, speed and intensity per provider."""
    return st.provider_comparison(_clean(spark, root))


def fleet_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles seen, clean trips, km and vehicles used per day."""
    return st.fleet_daily_report(stages.observations(spark, root), _clean(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles and quartiles of duration per provider."""
    return st.approx_duration_quantiles(_clean(spark, root))


def approx_daily_active_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct vehicles used per provider and day."""
    return st.approx_daily_active_vehicles(_clean(spark, root))
