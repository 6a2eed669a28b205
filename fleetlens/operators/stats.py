"""Fleet and trip statistics over clean trips.

Totals and per-provider figures come from one pass where possible: a vehicle is
``(provider_id, vehicle_id)``, so the total number of distinct vehicles is the sum
of the per-provider numbers and needs no second distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.calendar import calendar_keys, hour_floor, seconds_between
from fleetlens.functions.summary import median, ranked_quantiles, summarize, summarize_ranked, summarize_scopes

KEY = ["provider_id", "vehicle_id"]


def fleet_size(trips: DataFrame) -> DataFrame:
    """Distinct vehicles per provider plus a total row (``provider_id`` NULL)."""
    per = trips.select(*KEY).distinct().groupBy("provider_id").agg(F.count(F.lit(1)).alias("n_vehicles"))
    total = per.groupBy().agg(F.sum("n_vehicles").cast("long").alias("n_vehicles")) \
        .select(F.lit(None).cast("int").alias("provider_id"), "n_vehicles")
    return per.unionByName(total)


def vehicle_lifespan(trips: DataFrame) -> DataFrame:
    """First and last trip start per vehicle and the seconds between them."""
    return (trips.groupBy(*KEY).agg(F.min("start_ts").alias("first_start"), F.max("start_ts").alias("last_start"))
            .withColumn("lifespan_s", seconds_between("first_start", "last_start")))


def distinct_vehicle_days(trips: DataFrame) -> DataFrame:
    """One row per calendar day, provider and vehicle with a trip."""
    return trips.select(F.to_date("start_ts").alias("day"), *KEY).distinct()


def trip_calendar_features(trips: DataFrame) -> DataFrame:
    keys = calendar_keys("start_ts")
    return trips.select("obs_id", *[keys[k].alias(k) for k in
                                    ["year", "yday", "dhour", "yhour", "dweek", "whour", "calweek"]])


def hourly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per (year, hour of year), per provider and in total (grouping sets)."""
    keys = calendar_keys("start_ts")
    t = trips.select(keys["year"].alias("year"), keys["yhour"].alias("yhour"), "provider_id")
    per = t.groupBy("year", "yhour", "provider_id").agg(F.count(F.lit(1)).alias("n_trips"))
    total = per.groupBy("year", "yhour").agg(F.sum("n_trips").cast("long").alias("n_trips")) \
        .select("year", "yhour", F.lit(None).cast("int").alias("provider_id"), "n_trips")
    return per.unionByName(total)


def provider_scopes(with_all: bool = True, extra: list | None = None):
    scopes = [("all", None)] if with_all else []
    scopes += extra or []
    scopes.append(("provider_{}", F.col("provider_id").isNotNull()))
    return scopes


def daily_distance_summary(trips: DataFrame) -> DataFrame:
    """Metres ridden per day and per provider-day, each pooled into one summary."""
    day = F.to_date("start_ts")
    per_day = trips.groupBy(day.alias("day")).agg(F.sum("distance_m").alias("v")).select(F.lit("day").alias("scope"), "v")
    per_pd = trips.groupBy("provider_id", day.alias("day")).agg(F.sum("distance_m").alias("v")) \
        .select(F.lit("provider_day").alias("scope"), "v")
    return summarize(per_day.unionByName(per_pd), "v", ["scope"])


def distance_summary(trips: DataFrame, private_provider: int = 2) -> DataFrame:
    scopes = provider_scopes(extra=[(f"without_{private_provider}", F.col("provider_id") != private_provider)])
    return summarize_scopes(trips, "distance_m", scopes, ranked=True)


def duration_summary(trips: DataFrame) -> DataFrame:
    return summarize_scopes(trips, "duration_s", provider_scopes(), ranked=True)


def duration_by_start_hour(trips: DataFrame) -> DataFrame:
    return summarize_ranked(trips.withColumn("dhour", F.hour("start_ts")), "duration_s", ["dhour"])


def speed_summary(trips: DataFrame) -> DataFrame:
    return summarize_ranked(trips, "speed_kmh")


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Trips per day (all) and per provider-day, summarised per scope; empty days absent."""
    day = F.to_date("start_ts")
    per = trips.groupBy("provider_id", day.alias("day")).agg(F.count(F.lit(1)).alias("v"))
    all_days = per.groupBy("day").agg(F.sum("v").alias("v")).select(F.lit("all").alias("scope"), "v")
    prov = per.select(F.format_string("provider_%d", F.col("provider_id")).alias("scope"), "v")
    return summarize(all_days.unionByName(prov), "v", ["scope"])


def daily_active_vehicles(trips: DataFrame) -> DataFrame:
    used = trips.groupBy("provider_id", F.to_date("start_ts").alias("day")) \
        .agg(F.count_distinct("vehicle_id").alias("used"))
    return summarize(used, "used", ["provider_id"])


def trips_per_hour_summary(trips: DataFrame) -> DataFrame:
    per = trips.groupBy("provider_id", hour_floor("start_ts").alias("h")).agg(F.count(F.lit(1)).alias("v"))
    return summarize(per, "v", ["provider_id"])


def trips_per_vehicle(trips: DataFrame) -> DataFrame:
    per = trips.groupBy(*KEY).agg(F.count(F.lit(1)).alias("v"))
    return summarize(per, "v", ["provider_id"])


def trips_per_vehicle_day(trips: DataFrame) -> DataFrame:
    per = trips.groupBy(*KEY, F.to_date("start_ts").alias("day")).agg(F.count(F.lit(1)).alias("v"))
    return summarize_scopes(per, "v", provider_scopes())


def provider_comparison(trips: DataFrame) -> DataFrame:
    """Key figures per provider side by side."""
    per_vd = (trips.groupBy("provider_id", "vehicle_id", F.to_date("start_ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("v"))
              .groupBy("provider_id").agg(median("v").alias("median_trips_per_vehicle_day")))
    main = trips.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct("vehicle_id").alias("n_vehicles"),
        F.avg("distance_m").alias("mean_distance_m"),
        F.avg("speed_kmh").alias("mean_speed_kmh"))
    med = ranked_quantiles(trips, "duration_s", ["provider_id"], (0.5,), ("median_duration_s",))
    return main.join(med, on="provider_id", how="left").join(per_vd, on="provider_id", how="left").select(
        "provider_id", "n_trips", "n_vehicles", "mean_distance_m", "median_duration_s", "mean_speed_kmh",
        "median_trips_per_vehicle_day")


def fleet_daily_report(obs: DataFrame, trips: DataFrame) -> DataFrame:
    """Per observed day: vehicles seen, clean trips, km ridden and vehicles used."""
    seen = (obs.select(F.to_date("ts").alias("day"), *KEY).distinct()
            .groupBy("day").agg(F.count(F.lit(1)).alias("n_seen")))
    t = trips.select(F.to_date("start_ts").alias("day"), *KEY, "distance_m")
    used = t.select("day", *KEY).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("n_used"))
    rides = t.groupBy("day").agg(F.count(F.lit(1)).alias("n_trips"), F.sum("distance_m").alias("_m"))
    return (seen.join(rides, "day", "left").join(used, "day", "left")
            .select("day", "n_seen", F.coalesce("n_trips", F.lit(0)).cast("long").alias("n_trips"),
                    F.coalesce(F.col("_m") / 1000.0, F.lit(0.0)).alias("km"),
                    F.coalesce("n_used", F.lit(0)).cast("long").alias("n_used")))


def approx_duration_quantiles(trips: DataFrame, qs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of duration per provider, in bounded memory."""
    arr = F.percentile_approx("duration_s", list(qs), accuracy)
    per = trips.filter(F.col("duration_s").isNotNull()).groupBy("provider_id").agg(arr.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return per.select("provider_id", F.inline(pairs)).select("provider_id", "q", "value")


def approx_daily_active_vehicles(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per provider and day."""
    return (trips.groupBy("provider_id", F.to_date("start_ts").alias("day"))
            .agg(F.greatest(F.approx_count_distinct("vehicle_id", rsd), F.lit(1)).cast("long").alias("approx_vehicles")))
