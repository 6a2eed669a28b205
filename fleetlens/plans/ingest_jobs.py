"""Jobs that land feed responses into the observation and station tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import ingest as ing
from fleetlens.plans import stages
from fleetlens.sources import feeds, files
from fleetlens.sources.tables import OBSERVATIONS, STATIONS, read_table


def new_rows(spark: SparkSession, payloads: DataFrame, providers: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sightings that landed responses add to the history, with new ids, and the rejected items."""
    items = stages.materialize(feeds.vehicle_items(payloads))
    fresh, rejected = ing.new_sightings(items, providers, history)
    return ing.assign_ids(stages.materialize(fresh), history), rejected


def ingest_vehicle_polls(spark: SparkSession, root: str) -> DataFrame:
    """The rows that landing the stored feed responses appends to the history."""
    new, _ = new_rows(spark, read_table(spark, root, "payloads"), read_table(spark, root, "providers"),
                       read_table(spark, root, "observations"))
    return new


def ingest_vehicle_polls_job(spark: SparkSession, payloads_path: str, providers_path: str, history_path: str,
                             quarantine_path: str) -> DataFrame:
    """Append new sightings to the history table (Parquet folder) and quarantine bad items.

    The new rows are materialised before the append, so the job never reads what
    it is writing; running it again on the same landing appends nothing to either.
    """
    payloads = spark.read.parquet(payloads_path)
    providers = spark.read.parquet(providers_path)
    history = spark.read.schema(OBSERVATIONS).parquet(history_path)
    new, rejected = new_rows(spark, payloads, providers, history)
    new = stages.materialize(new)
    add_rejected(rejected, quarantine_path)
    new.write.mode("append").parquet(history_path)
    return new


def add_rejected(rejected: DataFrame, path: str) -> None:
    """Append rejected items to the quarantine at ``path``, except those of payloads that have items there already."""
    known = files.read_grown_table(rejected.sparkSession, path, rejected.schema).select("payload_id").distinct()
    # Written once before the append, which must not read what it is writing.
    stages.materialize(rejected.join(known, "payload_id", "left_anti").select(rejected.columns)).write.mode("append").parquet(path)


def refresh_station_table(spark: SparkSession, root: str) -> DataFrame:
    """The station table after merging the landed station listings."""
    return ing.merge_stations(read_table(spark, root, "stations"),
                              feeds.station_listings(read_table(spark, root, "payloads")))


def refresh_station_table_job(spark: SparkSession, payloads_path: str, stations_path: str, target: str,
                              quarantine_path: str | None = None) -> str:
    """Write the merged station table as a new version at ``target``."""
    listings = feeds.station_listings(spark.read.parquet(payloads_path))
    if quarantine_path:
        listings.filter(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_path)
    merged = ing.merge_stations(spark.read.schema(STATIONS).parquet(stations_path), listings)
    merged.write.mode("errorifexists").parquet(target)
    return target
