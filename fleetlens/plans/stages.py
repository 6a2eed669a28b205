"""Shared stages of the history-to-trips path, each as a function of the tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from fleetlens.config import Settings
from fleetlens.operators import history as hist
from fleetlens.operators import segments as seg
from fleetlens.operators import trips as tr
from fleetlens.sources.routes import parse_route_responses
from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import read_table

SECRET_CONF = "fleetlens.pseudonym.secret"


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def compacted(spark: SparkSession, root: str, settings: Settings = Settings()) -> DataFrame:
    """The compacted history."""
    return hist.compact_observations(observations(spark, root), settings)


def segments(spark: SparkSession, root: str, settings: Settings = Settings()) -> DataFrame:
    """Classified segments of the compacted history."""
    return seg.segments_from_compacted(compacted(spark, root, settings), settings)


def routes(spark: SparkSession, root: str) -> DataFrame:
    return parse_route_responses(read_table(spark, root, "route_responses"))


def routed(spark: SparkSession, root: str, settings: Settings = Settings()) -> DataFrame:
    """Segments with road distances."""
    return tr.attach_routes(segments(spark, root, settings), routes(spark, root))


def clean(spark: SparkSession, root: str, settings: Settings = Settings()) -> DataFrame:
    """The clean trips. The plausible ones, a small part of the segments, are computed once."""
    return clean_of(routed(spark, root, settings), settings)


def clean_of(routed: DataFrame, settings: Settings = Settings()) -> DataFrame:
    return tr.clean_trips(materialize(tr.plausible_trips(routed, settings).drop("geometry")), settings)


def available(spark: SparkSession, root: str, settings: Settings = Settings()) -> DataFrame:
    """Routed segments without trips longer than the maximum (occupancy input)."""
    return tr.without_long_trips(routed(spark, root, settings), settings)


def public_trips(spark: SparkSession, root: str, wanted: Column | None = None) -> DataFrame:
    """Published trips, or those ``wanted``, each trip once (rows sharing a ``trip_id`` are copies)."""
    trips = read_table(spark, root, "public_trips")
    return (trips if wanted is None else trips.where(wanted)).dropDuplicates(["trip_id"])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where one input feeds several jobs (bounds, spine and counts), so the
    upstream shuffles run once and a lost executor does not recompute them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def secret(spark: SparkSession) -> str:
    """The pseudonym salt: the session setting, or a fresh random value."""
    value = spark.conf.get(SECRET_CONF, None)
    if not value:
        value = uuid.uuid4().hex
        spark.conf.set(SECRET_CONF, value)
    return value
