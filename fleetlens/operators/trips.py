"""Routing attachment, trip measures, cleaning and pseudonymised publication."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import Settings
from fleetlens.functions.calendar import floor_minutes, ntz_literal, seconds_between
from fleetlens.functions.geo import haversine_m, round_half_even
from fleetlens.operators.segments import SEGMENT_COLUMNS, in_box

ENDPOINTS = ["start_lat", "start_lon", "end_lat", "end_lon"]
ROUTED_COLUMNS = SEGMENT_COLUMNS + ["distance_m", "route_s", "geometry", "distance_source"]
TRIP_COLUMNS = [c for c in ROUTED_COLUMNS if c != "geometry"] + ["duration_s", "speed_kmh"]


def latest_routes(routes: DataFrame, profile: str = "bike") -> DataFrame:
    """One usable route per endpoint pair: the latest answer, then the highest id."""
    best = F.max(F.struct("requested_at", "request_id", "distance_m", "route_s", "geometry")).alias("_r")
    return (routes.filter((F.col("profile") == profile) & F.col("distance_m").isNotNull())
            .groupBy(*ENDPOINTS).agg(best)
            .select(*ENDPOINTS, F.col("_r.distance_m").alias("r_distance_m"),
                    F.col("_r.route_s").alias("r_route_s"), F.col("_r.geometry").alias("r_geometry")))


def attach_routes(segments: DataFrame, routes: DataFrame, profile: str = "bike") -> DataFrame:
    """Add road distance and time to trips; parked segments keep NULLs.

    Trips without a stored route get the great-circle distance, marked in
    ``distance_source``. The route side is reduced to one row per endpoint pair
    and tagged ``mode = 'trip'``, so one left join on endpoints and mode enriches
    trips only while parked rows pass through unmatched (still spread over
    partitions by their endpoints; adaptive execution splits a hot pair).
    """
    best = latest_routes(routes, profile).withColumn("mode", F.lit("trip"))
    j = segments.join(best, on=[*ENDPOINTS, "mode"], how="left")
    is_trip = F.col("mode") == "trip"
    return j.select(
        *SEGMENT_COLUMNS,
        F.when(is_trip, F.coalesce(F.col("r_distance_m"),
                                   haversine_m("start_lat", "start_lon", "end_lat", "end_lon"))).alias("distance_m"),
        F.col("r_route_s").alias("route_s"),
        F.col("r_geometry").alias("geometry"),
        F.when(is_trip, F.when(F.col("r_distance_m").isNotNull(), "route").otherwise("great_circle"))
        .alias("distance_source"))


def trip_metrics(df: DataFrame) -> DataFrame:
    """Add ``duration_s`` and ``speed_kmh`` (NULL without distance or with zero duration)."""
    dur = seconds_between("start_ts", "end_ts")
    return df.withColumn("duration_s", dur).withColumn(
        "speed_kmh", F.try_divide(F.col("distance_m") / 1000.0, F.col("duration_s") / 3600.0))


def without_long_trips(routed: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Drop trips longer than the maximum; parked periods of any length stay."""
    too_long = (F.col("mode") == "trip") & (seconds_between("start_ts", "end_ts") > F.lit(settings.max_trip_s))
    return routed.filter(~F.coalesce(too_long, F.lit(False)))


def within_period(df: DataFrame, start: datetime | None = None, end: datetime | None = None, closed: str = "both",
                  ts: str = "start_ts") -> DataFrame:
    """Rows whose ``ts`` lies between ``start`` and ``end``; an end that isn't given doesn't bound.

    ``closed`` says which of the two instants belong to the period: ``both``,
    ``start``, ``end`` or ``neither``.
    """
    if closed not in ("both", "start", "end", "neither"):
        raise ValueError(f"closed must be both, start, end or neither, not {closed!r}")
    if start is not None:
        df = df.filter(F.col(ts) >= ntz_literal(start) if closed in ("both", "start") else F.col(ts) > ntz_literal(start))
    if end is not None:
        df = df.filter(F.col(ts) <= ntz_literal(end) if closed in ("both", "end") else F.col(ts) < ntz_literal(end))
    return df


def plausible_trips(routed: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The fused cleaning filter: trips in the city box, at most a day long, after
    the study start, longer than the minimum distance and slower than the maximum
    speed, not starting in the dropped hours.

    A plain conjunction, so that all but the distance and speed conditions are
    tested before routes are attached."""
    t = trip_metrics(routed)
    keep = ((F.col("mode") == "trip")
            & in_box(("start", "end"), settings.city_box)
            & (F.col("duration_s") <= F.lit(settings.max_trip_s))
            & (F.col("start_ts") >= F.lit(settings.study_start).cast("timestamp_ntz"))
            & (F.col("distance_m") > F.lit(settings.min_distance_m))
            & (F.col("speed_kmh") < F.lit(settings.max_speed_kmh))
            & ~F.hour("start_ts").isin(list(settings.dropped_start_hours)))
    return t.filter(keep)


def drop_last_trip(trips: DataFrame) -> DataFrame:
    """Remove each vehicle's latest trip (ties: highest ``obs_id``).

    The latest trip per vehicle comes from a grouped ``max`` (partial aggregation,
    so a vehicle with very many trips is not one task), then an anti join on the
    unique ``obs_id`` removes it.
    """
    last = (trips.groupBy("provider_id", "vehicle_id")
            .agg(F.max(F.struct("start_ts", "obs_id")).alias("_l"))
            .select(F.col("_l.obs_id").alias("obs_id")))
    return trips.join(last, on="obs_id", how="left_anti")


def clean_trips(routed: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Plausible trips with duration and speed, without each vehicle's last trip."""
    kept = plausible_trips(routed, settings)
    if settings.drop_last_trip:
        kept = drop_last_trip(kept)
    return kept.select(*TRIP_COLUMNS)


def with_pseudonym(df: DataFrame, secret: str, *cols: str) -> DataFrame:
    """Add ``trip_id``, a salted SHA-256 pseudonym (32 hex digits) of the given columns.

    The secret is read from a table of one row, so query plans and event logs don't show it.
    """
    salt = df.sparkSession.createDataFrame([(secret,)], "salt string").scalar()
    return df.withColumn("trip_id", F.substring(F.sha2(F.concat_ws("|", salt, *[F.col(c).cast("string") for c in cols]), 256), 1, 32))


def coarsen(df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Floor times to the quarter hour and round positions to 3 decimals."""
    return df.withColumns({
        "start_ts": floor_minutes("start_ts", settings.coarse_minutes),
        "end_ts": floor_minutes("end_ts", settings.coarse_minutes),
        **{c: round_half_even(c, settings.coarse_digits) for c in ENDPOINTS},
    })


def pseudonymize_raw(routed: DataFrame, secret: str, settings: Settings = Settings()) -> DataFrame:
    """All inferred trips of every provider, coarse and without identities."""
    trips = routed.filter(F.col("mode") == "trip")
    out = coarsen(with_pseudonym(trips, secret, "provider_id", "vehicle_id", "obs_id"), settings)
    return out.select("trip_id", "start_ts", "end_ts", *ENDPOINTS, "distance_m")


def pseudonymize_clean(trips: DataFrame, secret: str, settings: Settings = Settings()) -> DataFrame:
    """Clean trips without the private provider, coarse, keeping distance, duration and speed."""
    kept = trips.filter(F.col("provider_id") != settings.private_provider)
    out = coarsen(with_pseudonym(kept, secret, "provider_id", "vehicle_id", "obs_id"), settings)
    return out.select("trip_id", "start_ts", "end_ts", *ENDPOINTS, "distance_m", "duration_s", "speed_kmh")


def public_order(df: DataFrame) -> DataFrame:
    """Shuffle rows by pseudonym so a published file is not in vehicle and time order."""
    return df.repartition("trip_id").sortWithinPartitions("trip_id")
