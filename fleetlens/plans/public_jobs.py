"""Jobs over the published trips: distributions, time profiles and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.config import Settings
from fleetlens.functions.calendar import seconds_between
from fleetlens.operators import public as pub
from fleetlens.operators import spatial as sp
from fleetlens.operators.clipping import clip_to_rectangle
from fleetlens.plans import stages
from fleetlens.sources.tables import read_table

# Inner-city envelope of the close-up map (lon 13.277-13.511, lat 52.458-52.553).
CLIP_BOX = (13.277, 13.511, 52.458, 52.553)


def _zones(spark, root):
    return read_table(spark, root, "zones")


def _stops(spark, root):
    return read_table(spark, root, "stops")


def distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Public trip distances in 100 bins over 0-5,000 m."""
    return pub.histogram(stages.public_trips(spark, root), "distance_m", 100, 0.0, 5000.0)


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Public trip minutes (from the quarter-hour times) in 10 bins over 0-250."""
    return pub.histogram(pub.public_minutes(stages.public_trips(spark, root)), "minutes", 10, 0.0, 250.0)


def speed_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Public trip speeds in 10 bins over their own range."""
    return pub.histogram(stages.public_trips(spark, root), "speed_kmh", 10)


def start_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Public trip starts by hour, weekday, hour of week, ISO week and day of year."""
    return pub.start_time_profile(stages.public_trips(spark, root))


def trip_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Start and end points of the public trips."""
    return pub.trip_endpoints(stages.public_trips(spark, root))


def _counted(spark, root, end: str, **by) -> DataFrame:
    """Public trips per position (``lat``, ``lon``) of their start or end, and per ``by``.

    Published positions repeat, so map layers count first and then look up the few
    positions, instead of joining every trip.
    """
    return (stages.public_trips(spark, root)
            .groupBy(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lon").alias("lon"), *[c.alias(n) for n, c in by.items()])
            .agg(F.count(F.lit(1)).alias("n")))


def zone_counts(spark: SparkSession, root: str, end: str = "start", **by) -> DataFrame:
    """``zone_id``, the columns ``by`` and ``n``: public trips that start or end in each zone."""
    counts = _counted(spark, root, end, **by)
    return sp.assign_zone(counts, _zones(spark, root), "lat", "lon").groupBy("zone_id", *by).agg(F.sum("n").alias("n"))


def od_cells(spark: SparkSession, root: str) -> DataFrame:
    trips = stages.public_trips(spark, root).select("trip_id", "start_ts", "end_ts", "start_lat", "start_lon",
                                                    "end_lat", "end_lon")
    points = trips.select(F.explode(F.array(*[F.struct(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lon").alias("lon"))
                                              for end in ("start", "end")])).alias("p")).select("p.*")
    located = stages.materialize(sp.locate_points(points, _zones(spark, root)))
    e = trips
    for end in ("start", "end"):
        e = e.join(located.toDF(f"{end}_lat", f"{end}_lon", f"cell_id_{end}"), [f"{end}_lat", f"{end}_lon"], "left")
    return e.select("trip_id", "start_ts", "end_ts", seconds_between("start_ts", "end_ts").alias("duration_s"),
                    "cell_id_start", "cell_id_end")


def od_cell_export(spark: SparkSession, root: str) -> DataFrame:
    """Each public trip with the planning areas of its start and end (NULL outside)."""
    return od_cells(spark, root)


def od_cell_export_job(spark: SparkSession, root: str, target: str) -> str:
    """Write the origin-destination records as JSON Lines, keeping NULL fields."""
    (od_cells(spark, root).write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss").json(target))
    return target


def zone_od_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips between planning areas; NULL stands for outside all areas."""
    return od_cells(spark, root).groupBy("cell_id_start", "cell_id_end").agg(F.count(F.lit(1)).alias("n_trips"))


def _zone_layer(spark, root, end):
    counts = zone_counts(spark, root, end).withColumnRenamed("n", "n_trips")
    return _zones(spark, root).join(counts, "zone_id").select("zone_id", "gml_id", "zone_name", "district", "n_trips", "polygons")


def zone_start_layer(spark: SparkSession, root: str) -> DataFrame:
    """Public trip starts per planning area, with the area's attributes and geometry."""
    return _zone_layer(spark, root, "start")


def zone_end_layer(spark: SparkSession, root: str) -> DataFrame:
    """Public trip ends per planning area, with the area's attributes and geometry."""
    return _zone_layer(spark, root, "end")


def district_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Start matches per district, ascending."""
    zones = _zones(spark, root).select("zone_id", "district")
    return (zone_counts(spark, root).join(zones, "zone_id").groupBy("district")
            .agg(F.sum("n").alias("n_starts")).orderBy("n_starts", "district"))


def top_zones(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` planning-area names with the most start matches (names pooled)."""
    zones = _zones(spark, root).select("zone_id", "zone_name")
    counts = zone_counts(spark, root).join(zones, "zone_id").groupBy("zone_name").agg(F.sum("n").alias("n_starts"))
    top = counts.orderBy(F.desc("n_starts"), "zone_name").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n_starts"), "zone_name")).cast("int").alias("rank"),
                      "zone_name", "n_starts")


def zone_hourly_starts(spark: SparkSession, root: str) -> DataFrame:
    """Start matches per planning area, weekday and hour."""
    return zone_counts(spark, root, dweek=F.weekday("start_ts"), dhour=F.hour("start_ts")).withColumnRenamed("n", "n_starts")


def stop_counts(spark: SparkSession, root: str, end: str = "start", **by) -> DataFrame:
    """``stop_id``, the columns ``by`` and ``n_starts`` (or ``n_ends``): public trips near each stop."""
    counts = _counted(spark, root, end, **by)
    hits = sp.within_catchment(counts, _stops(spark, root), Settings().stop_radius)
    return counts.join(hits, ["lat", "lon"]).groupBy("stop_id", *by).agg(F.sum("n").alias(f"n_{end}s"))


def stop_start_layer(spark: SparkSession, root: str, more_than: int = 0) -> DataFrame:
    """Transit stops with ``more_than`` public trip starts in their catchment, and how many."""
    counts = stop_counts(spark, root).where(F.col("n_starts") > more_than)
    return _stops(spark, root).join(counts, "stop_id").select("stop_id", "stop_name", "lat", "lon", "n_starts")


def top_stops(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` stops with the most starts in their catchment."""
    top = stop_start_layer(spark, root).orderBy(F.desc("n_starts"), "stop_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n_starts"), "stop_id")).cast("int").alias("rank"),
                      "stop_id", "stop_name", "n_starts")


def stop_hourly_starts(spark: SparkSession, root: str) -> DataFrame:
    """Starts near each stop by hour of day."""
    return stop_counts(spark, root, dhour=F.hour("start_ts"))


def clip_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone start layer cut to the inner-city envelope; counts stay unscaled."""
    layer = zone_start_layer(spark, root)
    lon_min, lon_max, lat_min, lat_max = CLIP_BOX
    clipped = clip_to_rectangle(layer.select("zone_id", "polygons"), lon_min, lon_max, lat_min, lat_max)
    return layer.select("zone_id", "n_trips").join(clipped, "zone_id").select("zone_id", "n_trips", "polygons")


def flatten_zone_parts(spark: SparkSession, root: str) -> DataFrame:
    """One row per planning-area part."""
    return sp.flatten_zone_parts(_zones(spark, root))


def coverage_grid(spark: SparkSession, root: str) -> DataFrame:
    """Polling centres covering each district's bounding box."""
    return sp.coverage_grid(_zones(spark, root))


def endpoint_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of public trip starts and ends on grid cells inside the zones."""
    trips = stages.public_trips(spark, root)
    cells = stages.materialize(sp.grid_cells_in_zones(_zones(spark, root)))
    out = []
    for endpoint in ("start", "end"):
        pts = trips.select(F.col(f"{endpoint}_lat").alias("lat"), F.col(f"{endpoint}_lon").alias("lon")) \
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        dens = sp.endpoint_density(pts, cells.select("cell_i", "cell_j"))
        out.append(dens.select(F.lit(endpoint).alias("endpoint"), "cell_i", "cell_j", "density"))
    res = out[0].unionByName(out[1])
    return res.join(cells, ["cell_i", "cell_j"]).select("endpoint", "cell_i", "cell_j", "lat", "lon", "density")


def zone_parked_availability(spark: SparkSession, root: str, avail: DataFrame | None = None) -> DataFrame:
    """Parked, rentable vehicles per planning area at hourly instants."""
    from fleetlens.operators import occupancy as occ
    avail = avail if avail is not None else stages.materialize(stages.available(spark, root).drop("geometry"))
    parked = avail.filter(F.col("mode") == "accessible")
    located = sp.assign_zone(parked, _zones(spark, root), "start_lat", "start_lon", "inner")
    t0, t_stop = occ.spine_bounds(avail)
    n = occ.tick_count(t0, t_stop, occ.HOUR_US)
    if n == 0:
        return located.limit(0).select(F.col("start_ts").alias("tick_ts"), "zone_id",
                                       F.lit(0).cast("long").alias("n_vehicles"))
    changes = occ.fleet_changes(located, t0, n, occ.HOUR_US, False, ("zone_id", "provider_id", "vehicle_id"), ["zone_id"])
    in_order = Window.partitionBy("zone_id").orderBy("k")
    # A number of vehicles holds until the zone's next change; after its last one there are none.
    counts = (changes.select("zone_id", "k", F.sum("change").over(in_order).alias("n_vehicles"), F.lead("k").over(in_order).alias("next"))
              .where("n_vehicles > 0").withColumn("k", F.explode(F.sequence("k", F.col("next") - 1))))
    return counts.select(occ.tick_ts(t0, F.col("k"), occ.HOUR_US).alias("tick_ts"), "zone_id", "n_vehicles")


def zone_layer_job(spark: SparkSession, root: str, target: str, endpoint: str = "start") -> str:
    """Write the zone start (or end) layer as a GeoJSON FeatureCollection."""
    from fleetlens.sources import files
    layer = zone_start_layer(spark, root) if endpoint == "start" else zone_end_layer(spark, root)
    files.write_geojson(files.geojson_features(layer, files.zone_geometry(),
                                               ["zone_id", "gml_id", "zone_name", "district", "n_trips"]), target)
    return target


def stop_layer_job(spark: SparkSession, root: str, target: str) -> str:
    """Write the stop start layer as a GeoJSON FeatureCollection of points."""
    from fleetlens.sources import files
    layer = stop_start_layer(spark, root)
    files.write_geojson(files.geojson_features(layer, files.point_geometry(), ["stop_id", "stop_name", "n_starts"]),
                        target)
    return target
