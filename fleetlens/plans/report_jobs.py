"""Reports for planners and publishers: what was cleaned, what is safe to publish, where and when bikes are used."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import Settings
from fleetlens.functions.calendar import ntz_literal
from fleetlens.operators import occupancy as occ
from fleetlens.operators import routing as rt
from fleetlens.operators import trips as tr
from fleetlens.operators.segments import in_box
from fleetlens.plans import occupancy_jobs, public_jobs, stages
from fleetlens.sources import files
from fleetlens.sources.tables import read_table

OUTCOMES = ("outside_area", "too_long", "before_study", "implausible", "night_start", "last_trip", "kept")
PERIODS = {"before": (datetime(2025, 9, 1), datetime(2025, 9, 15)), "after": (datetime(2025, 9, 15), datetime(2025, 9, 29))}


def cleaning_outcomes(routed: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Trips per provider and cleaning rule: each trip counts for the first rule that removes it."""
    trips = tr.trip_metrics(routed.filter(F.col("mode") == "trip"))
    plausible = (F.col("distance_m") > settings.min_distance_m) & (F.col("speed_kmh") < settings.max_speed_kmh)
    outcome = (F.when(~in_box(("start", "end"), settings.city_box), "outside_area")
               .when(F.col("duration_s") > settings.max_trip_s, "too_long")
               .when(F.col("start_ts") < F.lit(settings.study_start).cast("timestamp_ntz"), "before_study")
               .when(~F.coalesce(plausible, F.lit(False)), "implausible")
               .when(F.hour("start_ts").isin(list(settings.dropped_start_hours)), "night_start").otherwise("kept"))
    per = trips.groupBy("provider_id", "vehicle_id", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    # A vehicle with any trip left loses its last one.
    lost = F.when(F.col("outcome") == "kept", 1).otherwise(0)
    rows = F.array(F.struct("outcome", (F.col("n") - lost).alias("n")), F.struct(F.lit("last_trip").alias("outcome"), lost.cast("long").alias("n")))
    counts = per.select("provider_id", F.inline(rows)).groupBy("provider_id").agg(
        *[F.sum(F.when(F.col("outcome") == o, F.col("n")).otherwise(0)).alias(o) for o in OUTCOMES])
    return counts.select("provider_id", F.inline(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("n_trips")) for o in OUTCOMES])))


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """How many inferred trips each cleaning rule removes, and how many are kept."""
    return cleaning_outcomes(stages.routed(spark, root))


def publication_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Public trips by the number of trips that look the same to someone who knows their start, their end or both."""
    trips = stages.public_trips(spark, root)
    ends = {end: [f"{end}_ts", f"{end}_lat", f"{end}_lon"] for end in ("start", "end")}
    out = None
    for known, columns in (ends | {"both": ends["start"] + ends["end"]}).items():
        sizes = trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("group_size"))
        part = sizes.groupBy(F.lit(known).alias("known"), "group_size").agg(F.sum("group_size").alias("n_trips"))
        out = part if out is None else out.unionByName(part)
    return out


def zone_demand_change(spark: SparkSession, root: str, periods: dict[str, tuple[datetime, datetime]] = PERIODS) -> DataFrame:
    """Public trip starts per planning area before and after a change, and the relative difference."""
    period = None
    for name, (start, end) in periods.items():
        inside = (F.col("start_ts") >= ntz_literal(start)) & (F.col("start_ts") < ntz_literal(end))
        period = F.when(inside, name) if period is None else period.when(inside, name)
    counts = public_jobs.zone_counts(spark, root, period=period).groupBy("zone_id").agg(
        *[F.sum(F.when(F.col("period") == name, F.col("n"))).alias(f"n_{name}") for name in periods])
    found = read_table(spark, root, "zones").select("zone_id").join(counts, "zone_id", "left").na.fill(0, ["n_before", "n_after"])
    return found.withColumn("change", F.try_divide(F.col("n_after") - F.col("n_before"), F.col("n_before")))


def busy_stop_map(spark: SparkSession, root: str, more_than: int = 10) -> DataFrame:
    """Transit stops with more than ``more_than`` ride starts nearby, with the ride ends there."""
    ends = public_jobs.stop_counts(spark, root, "end")
    return (public_jobs.stop_start_layer(spark, root, more_than).join(ends, "stop_id", "left").na.fill(0, ["n_ends"])
            .select("stop_id", "stop_name", "lat", "lon", "n_starts", "n_ends"))


def busy_stop_map_job(spark: SparkSession, root: str, target: str) -> str:
    """Write the busy stops as a GeoJSON FeatureCollection of points."""
    files.write_geojson(files.geojson_features(busy_stop_map(spark, root), files.point_geometry(),
                                               ["stop_id", "stop_name", "n_starts", "n_ends"]), target)
    return target


def provider_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Share of each provider's available fleet that is used on each day."""
    routed = stages.materialize(stages.routed(spark, root).drop("geometry"))
    fleet = occupancy_jobs.daily_available_fleet(spark, root, routed).where("provider_id is not null").select(
        F.to_date("tick_ts").alias("day"), "provider_id", F.col("n_vehicles").alias("n_available"))
    used = stages.clean_of(routed).groupBy(F.to_date("start_ts").alias("day"), "provider_id").agg(
        F.count_distinct("vehicle_id").alias("n_used"))
    return (fleet.join(used, ["day", "provider_id"], "left").na.fill(0, ["n_used"])
            .withColumn("share", F.try_divide("n_used", "n_available")))


def zone_daily_availability(spark: SparkSession, root: str) -> DataFrame:
    """Mean number of parked, rentable vehicles per planning area and day, with every area on every day."""
    avail = stages.materialize(stages.available(spark, root).drop("geometry"))
    t0, t_stop = occ.spine_bounds(avail)
    n = occ.tick_count(t0, t_stop, occ.HOUR_US)
    if not n:
        return spark.createDataFrame([], "day date, zone_id string, n_ticks long, mean_vehicles double")
    days = spark.range(n).groupBy(F.to_date(occ.tick_ts(t0, F.col("id"), occ.HOUR_US)).alias("day")).agg(F.count("id").alias("n_ticks"))
    first, last = (F.to_date(occ.tick_ts(t0, F.lit(k), occ.HOUR_US)) for k in (0, n - 1))
    zones = read_table(spark, root, "zones").select("zone_id", F.explode(F.sequence(first, last)).alias("day"))
    parked = public_jobs.zone_parked_availability(spark, root, avail).groupBy(F.to_date("tick_ts").alias("day"), "zone_id").agg(
        F.sum("n_vehicles").alias("n"))
    return (zones.join(days, "day").join(parked, ["day", "zone_id"], "left")
            .select("day", "zone_id", "n_ticks", (F.coalesce("n", F.lit(0)) / F.col("n_ticks")).alias("mean_vehicles")))


def nearby_poi_routes(spark: SparkSession, root: str, radius_m: float = 2000.0) -> DataFrame:
    """Every day-care centre within ``radius_m`` of each transit stop, with road times by bike, car and foot."""
    points = {}
    for name, key in (("stops", "stop_id"), ("pois", "poi_id")):
        places = read_table(spark, root, name).where("lat is not null and lon is not null").select(F.col(key).alias("pid"), "lat", "lon")
        nodes = rt.snap_to_nodes(places, read_table(spark, root, "road_nodes")).select("pid", "node_id")
        points[name] = stages.materialize(places.join(nodes, "pid"))
    stops, pois = points["stops"], points["pois"].withColumnRenamed("pid", "tid")
    near = rt.haversine_within(stops.select("pid", "lat", "lon"), pois.select("tid", "lat", "lon"), radius_m)
    near = near.join(stops.select("pid", F.col("node_id").alias("origin_node")), "pid").join(pois.select("tid", F.col("node_id").alias("dest_node")), "tid")
    near = stages.materialize(near)
    times = rt.multimodal_paths(near.select("origin_node", "dest_node"), read_table(spark, root, "road_edges"))
    return near.join(times, ["origin_node", "dest_node"]).select(
        F.col("pid").alias("stop_id"), F.col("tid").alias("poi_id"), "distance_m", "bike_time_s", "car_time_s", "foot_time_s")
