"""Weekly trends from stored day summaries against plain statistics of the trips."""

import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import trend_jobs
from fleetlens.sources.tables import PUBLIC_TRIPS, read_table


def check(found, trips):
    trips = {r.trip_id: r for r in trips}.values()
    days = {r.start_ts.date() for r in trips}
    assert len(found) == 3 * len(days) and {(r.day, r.measure) for r in found} == {(d, m) for d in days for m in trend_jobs.MEASURES}
    for r in found:
        values = [t[r.measure] for t in trips if 0 <= (r.day - t.start_ts.date()).days < 7 and t[r.measure] is not None]
        n = len(values)
        assert r.n == n
        if not n:
            assert r[3:] == (None,) * 7
            continue
        assert (r.mean, r.min, r.max) == (pytest.approx(statistics.fmean(values)), min(values), max(values))
        assert r.std == (pytest.approx(statistics.stdev(values), abs=1e-6) if n > 1 else None)
        for q, at in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert sum(v < at for v in values) <= (q + 0.01) * n + 1 and sum(v <= at for v in values) >= (q - 0.01) * n - 1


def test_trend_while_the_dataset_grows(spark, medium_dir, tmp_out):
    trips = read_table(spark, medium_dir, "public_trips")
    store, cut = f"{tmp_out}/store", datetime(2025, 9, 15, 12)
    early = trips.where(F.col("start_ts") < F.lit(str(cut)).cast("timestamp_ntz"))
    early.write.parquet(f"{tmp_out}/early/public_trips.parquet")
    check(trend_jobs.weekly_trip_trend_job(spark, f"{tmp_out}/early", store).collect(), early.collect())
    stored = {r.day for r in spark.read.parquet(store).collect()}
    assert max(stored) == cut.date() - timedelta(days=1)
    # The later run has no trips of stored days to read, and still gives the whole trend.
    late = trips.where(trend_jobs.outside_days("start_ts", list(stored)))
    late.write.parquet(f"{tmp_out}/late/public_trips.parquet")
    check(trend_jobs.weekly_trip_trend_job(spark, f"{tmp_out}/late", store).collect(), trips.collect())


def test_trend_of_days_apart_and_of_missing_values(spark, tmp_out):
    rows = [("a", 1, 5.0), ("a", 1, 5.0), ("b", 1, None), ("c", 12, None), ("d", 14, 7.0), ("e", 14, 7.0)]
    rows = [(i, datetime(2025, 9, d), datetime(2025, 9, d), 0.0, 0.0, 0.0, 0.0, v, v, None) for i, d, v in rows]
    spark.createDataFrame(rows, PUBLIC_TRIPS).write.parquet(f"{tmp_out}/public_trips.parquet")
    check(trend_jobs.weekly_trip_trend(spark, tmp_out).collect(), spark.createDataFrame(rows, PUBLIC_TRIPS).collect())
    spark.createDataFrame([], PUBLIC_TRIPS).write.parquet(f"{tmp_out}/none/public_trips.parquet")
    assert trend_jobs.weekly_trip_trend(spark, f"{tmp_out}/none").count() == 0


def test_gaps_between_days(spark):
    days = [date(2025, 9, d) for d in (3, 4, 7)]
    ts = spark.range(10).select(F.expr("timestamp_ntz'2025-09-01 23:59:59' + make_interval(0, 0, 0, cast(id as int))").alias("t"))
    assert [r.t.day for r in ts.where(trend_jobs.outside_days("t", days)).orderBy("t").collect()] == [1, 2, 5, 6, 8, 9, 10]
