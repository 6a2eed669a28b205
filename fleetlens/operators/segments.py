"""Segments: pairs of consecutive sightings of one vehicle.

A segment is a ``trip`` when the position changed between the two sightings and
``accessible`` (parked and rentable) when it did not. No trip is ever recorded
directly: it is inferred from two sightings at different places.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import Box, Settings
from fleetlens.functions.calendar import ntz_literal, seconds_between
from fleetlens.functions.geo import grid_key
from fleetlens.operators.history import KEY, ORDER, compact_observations, repair_swapped_coordinates
from fleetlens.operators.sequence import with_neighbors

SEGMENT_COLUMNS = ["obs_id", "vehicle_id", "provider_id", "start_ts", "end_ts",
                   "start_lat", "start_lon", "end_lat", "end_lon", "mode"]


def build_segments(obs: DataFrame, settings: Settings = Settings(), extra_key: tuple[str, ...] = ()) -> DataFrame:
    """Pair each sighting with the same vehicle's next one; the last has none.

    ``extra_key`` splits histories further into short spans of time (for example by export day).
    """
    n = with_neighbors(obs, [*KEY, *extra_key], ORDER, ["lat", "lon"], chunk_hours=None if extra_key else settings.chunk_hours, prev=None)
    return (n.filter(F.col("_next").isNotNull())
            .select("obs_id", "vehicle_id", "provider_id", *extra_key,
                    F.col("ts").alias("start_ts"), F.col("_next.ts").alias("end_ts"),
                    F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon"),
                    F.col("_next.lat").alias("end_lat"), F.col("_next.lon").alias("end_lon")))


def moved_on_grid(settings: Settings = Settings()) -> Column:
    """True when start and end fall in different grid cells (lat and lon digits)."""
    dlat, dlon = settings.move_digits
    return ((grid_key("start_lat", dlat) != grid_key("end_lat", dlat))
            | (grid_key("start_lon", dlon) != grid_key("end_lon", dlon)))


def moved_exactly() -> Column:
    return (F.col("start_lat") != F.col("end_lat")) | (F.col("start_lon") != F.col("end_lon"))


def classify_segments(segments: DataFrame, rule: str = "grid", settings: Settings = Settings()) -> DataFrame:
    """Add ``mode``: 'trip' if the bike moved, else 'accessible'.

    Rule ``grid`` compares positions on the (3, 4)-decimal grid; ``exact`` compares raw values.
    """
    moved = moved_on_grid(settings) if rule == "grid" else moved_exactly()
    return segments.withColumn("mode", F.when(moved, "trip").otherwise("accessible"))


def infer_segments(obs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Compaction, axis repair, pairing and grid classification, in that order."""
    return segments_from_compacted(compact_observations(obs, settings), settings)


def segments_from_compacted(compacted: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Axis repair, pairing and grid classification of an already compacted history."""
    repaired = repair_swapped_coordinates(compacted, settings, flag=None)
    segs = build_segments(repaired, settings)
    return classify_segments(segs, "grid", settings).select(*SEGMENT_COLUMNS)


def trips_only(segments: DataFrame) -> DataFrame:
    return segments.filter(F.col("mode") == "trip")


def in_box(prefixes: tuple[str, ...], box: Box) -> Column:
    cond = F.lit(True)
    for p in prefixes:
        cond = (cond & F.col(f"{p}_lat").between(box.lat_min, box.lat_max)
                & F.col(f"{p}_lon").between(box.lon_min, box.lon_max))
    return cond


def previous_day(obs: DataFrame, as_of: datetime) -> DataFrame:
    """Rows with ``as_of - 1 day < ts < as_of`` (both ends open)."""
    lo = ntz_literal(as_of - timedelta(days=1))
    hi = ntz_literal(as_of)
    return obs.filter((F.col("ts") > lo) & (F.col("ts") < hi))


def export_segments(day_rows: DataFrame, settings: Settings = Settings(), extra_key: tuple[str, ...] = ()) -> DataFrame:
    """Segments of the daily export over an already sliced set of rows.

    Axes are repaired first (latitude below 15 means swapped), then rows are
    paired, classified by exact position change, and both endpoints must lie in
    the export box. The vehicle id is not part of the output.
    """
    swapped = F.col("lat") < F.lit(settings.export_swap_lat_below)
    fixed = day_rows.withColumns({
        "lat": F.when(swapped, F.col("lon")).otherwise(F.col("lat")),
        "lon": F.when(swapped, F.col("lat")).otherwise(F.col("lon")),
    })
    segs = classify_segments(build_segments(fixed, settings, extra_key), "exact", settings)
    return (segs.filter(in_box(("start", "end"), settings.export_box))
            .select(*extra_key, "obs_id", "provider_id", "start_ts", "end_ts", "start_lat", "start_lon",
                    "end_lat", "end_lon", "mode",
                    seconds_between("start_ts", "end_ts").alias("duration_s")))


def daily_export(obs: DataFrame, as_of: datetime, settings: Settings = Settings()) -> DataFrame:
    """The previous day's segments before ``as_of``; the slice is cut before pairing."""
    return export_segments(previous_day(obs, as_of), settings)
