"""Stored road-router responses, parsed into a route table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The part of a router answer that the route table uses.
ROUTER_BODY = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("routes", T.ArrayType(T.StructType([
        T.StructField("distance", T.DoubleType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.ArrayType(T.ArrayType(T.DoubleType()))),
        ])),
    ]))),
    T.StructField("waypoints", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("location", T.ArrayType(T.DoubleType())),
        T.StructField("hint", T.StringType()),
        T.StructField("distance", T.DoubleType()),
    ]))),
])

ROUTE_COLUMNS = ["request_id", "profile", "requested_at", "start_lat", "start_lon", "end_lat", "end_lon",
                 "code", "distance_m", "route_s", "geometry", "waypoint_names"]


def parse_route_responses(responses: DataFrame) -> DataFrame:
    """One row per response: endpoints from ``coordinates`` ("lon,lat;lon,lat"),
    the code, and distance, duration, line and waypoint names of the first route.

    Bodies that do not parse give a NULL code; responses without routes give NULL
    route columns. Later (alternative) routes are ignored.
    """
    parsed = F.from_json(F.col("body"), ROUTER_BODY, {"mode": "PERMISSIVE"})
    pts = F.split(F.col("coordinates"), ";")
    a = F.split(F.get(pts, 0), ",")
    b = F.split(F.get(pts, 1), ",")
    first = F.get(F.col("_b.routes"), 0)
    has_route = F.coalesce(F.size(F.col("_b.routes")) > 0, F.lit(False))
    return (responses.withColumn("_b", parsed)
            .select("request_id", "profile", "requested_at",
                    F.get(b, 1).try_cast("double").alias("_elat"),
                    F.get(a, 1).try_cast("double").alias("start_lat"),
                    F.get(a, 0).try_cast("double").alias("start_lon"),
                    F.get(b, 0).try_cast("double").alias("_elon"),
                    F.col("_b.code").alias("code"),
                    F.when(has_route, first.distance).alias("distance_m"),
                    F.when(has_route, first.duration).alias("route_s"),
                    F.when(has_route, first.geometry.coordinates).alias("geometry"),
                    F.when(has_route, F.transform(F.col("_b.waypoints"), lambda w: w["name"])).alias("waypoint_names"))
            .withColumnsRenamed({"_elat": "end_lat", "_elon": "end_lon"})
            .select(*ROUTE_COLUMNS))
