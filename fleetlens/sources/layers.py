"""Map layers in the forms in which they are delivered: GeoJSON areas and stops, CSV points of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources.files import CSV_READ
from fleetlens.sources.tables import ZONES

POINT = "array<double>"
POLYGON = "array<array<array<double>>>"
POLYGONS = ZONES["polygons"].dataType
POI_FILE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                         T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])


def read_geojson(spark: SparkSession, path: str, properties: dict[str, str]) -> DataFrame:
    """The features of GeoJSON FeatureCollections, one row each.

    ``properties`` maps columns to the text properties that they come from. The
    geometry becomes ``kind`` and its ``coordinates`` as JSON text, whose nesting
    depends on the kind. A collection is read by one task; several files are read side by side.
    """
    fields = T.StructType([T.StructField(name, T.StringType()) for name in properties.values()])
    geometry = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])
    feature = T.StructType([T.StructField("properties", fields), T.StructField("geometry", geometry)])
    features = spark.read.schema(T.StructType([T.StructField("features", T.ArrayType(feature))])).option("multiLine", "true").json(path)
    return features.select(F.explode("features").alias("f")).select(
        *[F.col("f.properties").getField(name).alias(column) for column, name in properties.items()],
        F.col("f.geometry.type").alias("kind"), F.col("f.geometry.coordinates").alias("coordinates"))


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Planning areas from GeoJSON, as in the table ``zones``; an area of one part may be a plain polygon."""
    found = read_geojson(spark, path, {"zone_id": "spatial_name", "gml_id": "gml_id", "zone_name": "PLRNAME", "district": "BEZNAME"})
    polygons = F.when(F.col("kind") == "Polygon", F.array(F.from_json("coordinates", POLYGON))).otherwise(F.from_json("coordinates", POLYGONS))
    return found.select("zone_id", "gml_id", "zone_name", "district", polygons.alias("polygons"))


def read_stops(spark: SparkSession, path: str) -> DataFrame:
    """Transit stops from GeoJSON points, as in the table ``stops``."""
    found = read_geojson(spark, path, {"stop_id": "ID", "stop_name": "Bauwerk Name"})
    point = F.from_json("coordinates", POINT)
    return found.select("stop_id", "stop_name", F.get(point, F.lit(1)).alias("lat"), F.get(point, F.lit(0)).alias("lon"))


def read_pois(spark: SparkSession, path: str) -> DataFrame:
    """Points of interest from a CSV file ``id,name,lat,lon``, as in the table ``pois``."""
    return spark.read.schema(POI_FILE).options(**CSV_READ).csv(path).withColumnRenamed("id", "poi_id")


def map_layers(spark: SparkSession, zones: str, stops: str, pois: str) -> DataFrame:
    """All features of the three files in one table, with the columns that a layer lacks as null."""
    areas = read_zones(spark, zones).select(F.lit("zones").alias("layer"), F.col("zone_id").alias("feature_id"), F.col("zone_name").alias("name"),
                                            "gml_id", "district", F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"), "polygons")
    points = read_stops(spark, stops).select(F.lit("stops").alias("layer"), F.col("stop_id").alias("feature_id"), F.col("stop_name").alias("name"), "lat", "lon")
    places = read_pois(spark, pois).select(F.lit("pois").alias("layer"), F.col("poi_id").cast("string").alias("feature_id"), "name", "lat", "lon")
    return areas.unionByName(points.unionByName(places), allowMissingColumns=True)
