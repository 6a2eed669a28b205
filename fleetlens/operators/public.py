"""Operators over published (pseudonymised) trips: histograms, profiles, layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.calendar import calendar_keys, seconds_between


def histogram(df: DataFrame, value: str, bins: int, lo=None, hi=None) -> DataFrame:
    """Equal-width histogram ``(bin, lo, hi, n)`` with every bin present.

    Bins are left-closed except the last, which also holds the upper bound;
    values outside the range and NULLs are left out. Without ``lo``/``hi`` the
    range is the values' own ``[min, max]`` (widened by 0.5 each way if equal).
    Bin edges are ``lo + k·(hi - lo)/bins``; a value's bin is computed from the
    scaled offset and then corrected against those edges, so floating-point
    rounding never puts a value on the wrong side of an edge.
    """
    v = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    spark = df.sparkSession
    if lo is None or hi is None:
        mn, mx = v.agg(F.min("v"), F.max("v")).first()
        if mn is None:
            mn, mx = 0.0, 1.0
        if mn == mx:
            mn, mx = mn - 0.5, mx + 0.5
        lo, hi = float(mn), float(mx)
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins

    def edge(k):
        return F.when(k >= bins, F.lit(hi)).otherwise(F.lit(lo) + k.cast("double") * F.lit(width))

    raw = F.floor((F.col("v") - F.lit(lo)) * F.lit(bins / (hi - lo))).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    b = F.when(F.col("v") < edge(raw), raw - 1).otherwise(raw)
    b = F.when((F.col("v") >= edge(b + 1)) & (b < bins - 1), b + 1).otherwise(b)
    counted = (v.filter((F.col("v") >= lo) & (F.col("v") <= hi))
               .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counted, on="bin", how="left")
            .select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def public_minutes(trips: DataFrame) -> DataFrame:
    """Trip minutes from the published (floored) times; NULL end gives NULL."""
    return trips.withColumn("minutes", seconds_between("start_ts", "end_ts") / 60.0)


def start_time_profile(trips: DataFrame) -> DataFrame:
    """Trip starts per unit value for hour of day, weekday, hour of week, ISO week
    and day of year, in one aggregation over exploded ``(unit, value)`` pairs."""
    keys = calendar_keys("start_ts")
    units = ["dhour", "dweek", "whour", "calweek", "yday"]
    pairs = F.array(*[F.struct(F.lit(u).alias("unit"), keys[u].cast("int").alias("value")) for u in units])
    return (trips.select(F.inline(pairs)).groupBy("unit", "value").agg(F.count(F.lit(1)).alias("n_trips")))


def trip_endpoints(trips: DataFrame) -> DataFrame:
    """Start and end point layers: two rows per trip."""
    pts = F.array(
        F.struct(F.lit("start").alias("endpoint"), F.col("start_ts").alias("ts"),
                 F.col("start_lat").alias("lat"), F.col("start_lon").alias("lon")),
        F.struct(F.lit("end").alias("endpoint"), F.col("end_ts").alias("ts"),
                 F.col("end_lat").alias("lat"), F.col("end_lon").alias("lon")))
    return trips.select("trip_id", F.inline(pts))
