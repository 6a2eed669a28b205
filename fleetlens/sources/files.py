"""File sources and sinks: stage CSV files, JSON records and GeoJSON layers."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

#: White space, quotes and line breaks in texts survive; null is an empty field and the empty text is "".
CSV_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "timestampNTZFormat": TS_FORMAT}
#: No text holds this null marker, so only empty fields are read as null.
CSV_READ = CSV_WRITE | {"multiLine": "true", "nullValue": "\x00"}


def _flat(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text so a stage fits a CSV file."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_stage_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write a pipeline stage as CSV with a header; nested columns become JSON text."""
    _flat(df).write.mode(mode).options(**CSV_WRITE, compression=compression).csv(path)


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stage written by ``write_stage_csv`` with its declared schema.

    Nested columns are read as text and decoded with ``from_json``.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
                      else f.dataType, True) for f in schema.fields])
    df = spark.read.schema(text_schema).options(**CSV_READ).csv(path)
    return df.select(*[F.from_json(f.name, f.dataType).alias(f.name)
                       if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else F.col(f.name)
                       for f in schema.fields])


def read_grown_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table that jobs append to; empty before its first rows are written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_json_records(df: DataFrame, path: str, partition_by: list[str] | None = None,
                       mode: str = "errorifexists") -> None:
    """JSON Lines with NULL fields kept."""
    w = df.write.mode(mode).option("ignoreNullFields", "false").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def geojson_features(df: DataFrame, geometry: F.Column, properties: list[str]) -> DataFrame:
    """One GeoJSON Feature (as JSON text) per row."""
    feature = F.struct(F.lit("Feature").alias("type"),
                       F.struct(*[F.col(p) for p in properties]).alias("properties"),
                       geometry.alias("geometry"))
    return df.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def write_geojson(features: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one FeatureCollection file.

    Map layers have one feature per zone or stop, so the collection is bounded
    by a dimension table, not by the facts; it is assembled in one task.
    """
    doc = features.agg(F.concat(F.lit('{"type": "FeatureCollection", "features": ['),
                                F.coalesce(F.array_join(F.collect_list("feature"), ","), F.lit("")),
                                F.lit("]}")).alias("value"))
    doc.coalesce(1).write.mode(mode).text(path)


def zone_geometry(polygons: str = "polygons") -> F.Column:
    return F.struct(F.lit("MultiPolygon").alias("type"), F.col(polygons).alias("coordinates"))


def point_geometry(lat: str = "lat", lon: str = "lon") -> F.Column:
    return F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates"))
