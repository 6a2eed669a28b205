"""Scans of the stored tables, each with its declared schema.

Tables live as Parquet under one folder (``<root>/<name>.parquet``). Declaring the
schema keeps every job independent of inference and lets Catalyst prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("provider_id", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("provider_id", T.IntegerType()),
    T.StructField("feed", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("first_listed", T.TimestampNTZType()),
    T.StructField("last_listed", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
])

ROUTE_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("profile", T.StringType()),
    T.StructField("coordinates", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

PUBLIC_TRIPS = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("distance_m", T.DoubleType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("speed_kmh", T.DoubleType()),
])

PROVIDERS = T.StructType([
    T.StructField("provider_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

ZONES = T.StructType([
    T.StructField("zone_id", T.StringType()),
    T.StructField("gml_id", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("polygons", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))),
])

STOPS = T.StructType([
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

POIS = T.StructType([
    T.StructField("poi_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

ROAD_NODES = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

ROAD_EDGES = T.StructType([
    T.StructField("profile", T.StringType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("length_m", T.DoubleType()),
    T.StructField("time_s", T.DoubleType()),
])

_TRIP_START = [
    T.StructField("obs_id", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("provider_id", T.IntegerType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lon", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lon", T.DoubleType()),
    T.StructField("mode", T.StringType()),
    T.StructField("distance_m", T.DoubleType()),
    T.StructField("route_s", T.DoubleType()),
]

#: Columns of a stage file of segments, before routes are attached.
SEGMENT_FILE = T.StructType(_TRIP_START[:10])

#: Columns of the stage files that a publication writes.
STAGE_FILES: dict[str, T.StructType] = {
    "routed": T.StructType([*_TRIP_START, T.StructField("geometry", T.ArrayType(T.ArrayType(T.DoubleType()))),
                            T.StructField("distance_source", T.StringType())]),
    "clean": T.StructType([*_TRIP_START, T.StructField("distance_source", T.StringType()),
                           T.StructField("duration_s", T.DoubleType()), T.StructField("speed_kmh", T.DoubleType())]),
    "public": PUBLIC_TRIPS,
}

SCHEMAS: dict[str, T.StructType] = {
    "observations": OBSERVATIONS,
    "payloads": PAYLOADS,
    "stations": STATIONS,
    "route_responses": ROUTE_RESPONSES,
    "public_trips": PUBLIC_TRIPS,
    "providers": PROVIDERS,
    "zones": ZONES,
    "stops": STOPS,
    "pois": POIS,
    "road_nodes": ROAD_NODES,
    "road_edges": ROAD_EDGES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
