"""Trends over a growing dataset, from stored summaries of its days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.partial_summary import PARTIAL, partial_summaries, trailing_summaries
from fleetlens.plans import stages
from fleetlens.session import scratch_path
from fleetlens.streaming.common import path_exists

MEASURES = ["distance_m", "duration_s", "speed_kmh"]


def outside_days(ts: str, days: list[date]) -> Column:
    """Whether ``ts`` is on none of ``days``: a few ranges, which a scan can use to skip files."""
    def midnight(day: date) -> Column:
        return F.lit(f"{day} 00:00:00").cast("timestamp_ntz")

    if not days:
        return F.lit(True)
    days = sorted(days)
    out = (F.col(ts) < midnight(days[0])) | (F.col(ts) >= midnight(days[-1] + timedelta(days=1)))
    for before, after in zip(days, days[1:]):
        if after - before > timedelta(days=1):
            out = out | (F.col(ts) >= midnight(before + timedelta(days=1))) & (F.col(ts) < midnight(after))
    return out


def weekly_trip_trend_job(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The trend of the last seven days for every day, with summaries of closed days kept in ``store``.

    Only trips of days without a stored summary are read. The newest day may still
    get trips, so it is summed up in each run and stored once a later day has trips.
    """
    schema = f"day date, {PARTIAL}"
    stored = spark.read.schema(schema).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], schema)
    stored = stored.select("day", *[c.split()[0] for c in PARTIAL.split(", ")])
    done = [r.day for r in stored.select("day").distinct().collect()]
    trips = stages.public_trips(spark, root, outside_days("start_ts", done))
    new = stages.materialize(partial_summaries(trips, F.to_date("start_ts"), MEASURES))
    newest = new.agg(F.max("day")).first()[0]
    closed = new.where(F.col("day") < F.lit(newest))
    both = stages.materialize(stored.unionByName(new))
    # A day's partition is replaced as a whole, so a run that is repeated stores nothing twice.
    closed.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)
    return trailing_summaries(both, 7)


def weekly_trip_trend(spark: SparkSession, root: str) -> DataFrame:
    """Distance, duration and speed of public trips: a summary of the last seven days for every day."""
    return weekly_trip_trend_job(spark, root, scratch_path(spark, "trip-trend"))
