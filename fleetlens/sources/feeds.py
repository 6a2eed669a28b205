"""Landed feed responses turned into observation rows and station listings.

Each vehicle feed has its own JSON shape; every shape is parsed with a declared
schema (``from_json``), flattened with ``posexplode`` so document order is kept,
and checked item by item. A bad item is quarantined with a reason instead of
failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GBFS_BIKES = T.StructType([T.StructField("data", T.StructType([
    T.StructField("bikes", T.ArrayType(T.StructType([
        T.StructField("bike_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]))),
]))])

BOOKING_PAGE = T.StructType([T.StructField("items", T.ArrayType(T.StructType([
    T.StructField("rentalObject", T.StructType([T.StructField("providerRentalObjectId", T.StringType())])),
    T.StructField("position", T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
])))])

NEARBY = T.StructType([
    T.StructField("code", T.LongType()),
    T.StructField("bike", T.ArrayType(T.StructType([
        T.StructField("distId", T.StringType()),
        T.StructField("distX", T.DoubleType()),
        T.StructField("distY", T.DoubleType()),
    ]))),
])

MAP_VIEW = T.StructType([T.StructField("data", T.StructType([
    T.StructField("attributes", T.StructType([
        T.StructField("bikes", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("attributes", T.StructType([
                T.StructField("latitude", T.DoubleType()),
                T.StructField("longitude", T.DoubleType()),
            ])),
        ]))),
    ])),
]))])

GBFS_STATIONS = T.StructType([T.StructField("data", T.StructType([
    T.StructField("stations", T.ArrayType(T.StructType([
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.StringType()),
    ]))),
]))])

VEHICLE_FEEDS = ("free_bike_status", "booking_proposals", "nearby_bikes", "map_view")

ITEM_COLUMNS = ["payload_id", "provider_id", "feed", "ts", "pos", "raw_id", "vehicle_id", "lat", "lon", "reason"]


def _parse(payloads: DataFrame, feed: str, schema: T.StructType) -> DataFrame:
    p = payloads.filter(F.col("feed") == feed)
    return p.withColumn("_j", F.from_json("body", schema))


def _integer_text(raw: Column) -> Column:
    """The id as a plain decimal integer, or NULL if it is not an integer."""
    return F.trim(raw).try_cast("long").cast("string")


def vehicle_items(payloads: DataFrame) -> DataFrame:
    """All items of the four vehicle feeds with a ``reason`` (NULL when acceptable).

    The payloads are read once: each feed's items become an array of one shape. A
    body that cannot be used gives one row without an item.
    """
    def items(bikes: Column, raw_id, lat, lon) -> Column:
        return F.transform(bikes, lambda b: F.struct(raw_id(b).alias("raw_id"), lat(b).alias("lat"), lon(b).alias("lon")))

    feed, nearby = F.col("feed"), F.from_json("body", NEARBY)
    found = (
        F.when(feed == "free_bike_status", items(F.from_json("body", GBFS_BIKES)["data"]["bikes"],
                                                 lambda b: b["bike_id"], lambda b: b["lat"], lambda b: b["lon"]))
        .when(feed == "booking_proposals", items(F.from_json("body", BOOKING_PAGE)["items"],
                                                 lambda b: b["rentalObject"]["providerRentalObjectId"],
                                                 lambda b: F.get(b["position"]["coordinates"], F.lit(1)),
                                                 lambda b: F.get(b["position"]["coordinates"], F.lit(0))))
        .when(feed == "nearby_bikes", items(nearby["bike"], lambda b: F.substr(b["distId"], F.lit(2)),
                                            lambda b: b["distY"], lambda b: b["distX"]))
        .when(feed == "map_view", items(F.from_json("body", MAP_VIEW)["data"]["attributes"]["bikes"], lambda b: b["id"],
                                        lambda b: b["attributes"]["latitude"], lambda b: b["attributes"]["longitude"])))
    why = F.when(F.try_parse_json("body").isNull(), "unparseable_body") \
        .when((feed == "nearby_bikes") & ~F.coalesce(nearby["code"] == 0, F.lit(False)), "error_response")
    rows = payloads.filter(feed.isin(*VEHICLE_FEEDS)).select("payload_id", "provider_id", "feed", F.col("fetched_at").alias("ts"),
                                                            why.alias("why"), found.alias("found"))
    rows = rows.select("payload_id", "provider_id", "feed", "ts", "why",
                       F.posexplode_outer(F.when(F.col("why").isNull(), F.col("found"))).alias("pos", "_it"))
    rows = rows.filter("why is not null or pos is not null").select("payload_id", "provider_id", "feed", "ts", "pos", "_it.*", "why")
    raw = F.col("raw_id")
    rows = rows.withColumn("vehicle_id", F.when(feed == "map_view", raw).otherwise(_integer_text(raw)))
    vehicle = F.col("vehicle_id")
    reason = (F.when(F.col("why").isNotNull(), F.col("why")).when(raw.isNull(), "missing_id")
              .when((feed == "booking_proposals") & ((F.trim(raw) == "") | (vehicle == "0")), "zero_or_empty_id")
              .when(vehicle.isNull(), "not_integer_id").when(F.col("lat").isNull() | F.col("lon").isNull(), "null_coordinate"))
    return rows.withColumn("reason", reason).select(*ITEM_COLUMNS)


def station_listings(payloads: DataFrame) -> DataFrame:
    """Station items of ``station_information`` payloads with a ``reason`` (NULL when acceptable)."""
    p = _parse(payloads, "station_information", GBFS_STATIONS).filter(F.try_parse_json("body").isNotNull())
    items = p.select("payload_id", F.col("fetched_at").alias("listed_at"),
                     F.posexplode("_j.data.stations").alias("pos", "_it"))
    it = F.col("_it")
    sid = F.trim(it["station_id"]).try_cast("long")
    reason = F.when(it["station_id"].isNull(), "missing_id").when(sid.isNull(), "not_integer_id")
    return items.select("payload_id", "listed_at", F.col("pos").cast("int").alias("pos"),
                        it["station_id"].alias("raw_id"), sid.alias("station_id"),
                        it["lat"].alias("lat"), it["lon"].alias("lon"), it["name"].alias("name"),
                        it["short_name"].alias("short_name"),
                        F.trim(it["capacity"]).try_cast("int").alias("capacity"), reason.alias("reason"))
