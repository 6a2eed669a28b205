"""Histogram edges, start-time profile and pseudonymised publication."""

from datetime import datetime

from pyspark.sql import functions as F

from fleetlens.operators import public as pub
from fleetlens.operators import trips as tr


def test_histogram_edges(spark):
    vals = [0.0, 49.999, 50.0, 4999.0, 5000.0, 5000.1, -1.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = {r.bin: r for r in pub.histogram(df, "v", 100, 0.0, 5000.0).collect()}
    assert len(rows) == 100
    assert rows[0].n == 2 and rows[1].n == 1 and rows[99].n == 2
    assert rows[99].hi == 5000.0 and rows[1].lo == 50.0


def test_histogram_own_range_and_single_value(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = pub.histogram(df, "v", 10).orderBy("bin").collect()
    assert rows[0].lo == 2.5 and rows[-1].hi == 3.5 and sum(r.n for r in rows) == 2


def test_start_time_profile_units(spark):
    df = spark.createDataFrame([(datetime(2025, 9, 1, 7, 15),)], "start_ts timestamp_ntz")
    got = {(r.unit, r.value): r.n_trips for r in pub.start_time_profile(df).collect()}
    assert got == {("dhour", 7): 1, ("dweek", 0): 1, ("whour", 7): 1, ("calweek", 36): 1, ("yday", 244): 1}


def test_pseudonymized_trips_are_coarse_and_unlinkable(spark):
    rows = [(1, "v1", 0, datetime(2026, 5, 4, 10, 14, 59), datetime(2026, 5, 4, 10, 31), 52.12345, 13.4565,
             52.1235, 13.4575, "trip", 1000.0, None, None, "great_circle", 996.0, 3.6),
            (2, "v1", 2, datetime(2026, 5, 4, 11, 0), datetime(2026, 5, 4, 11, 20), 52.1, 13.4, 52.2, 13.5,
             "trip", 2000.0, None, None, "great_circle", 1200.0, 6.0)]
    cols = ("obs_id long, vehicle_id string, provider_id int, start_ts timestamp_ntz, end_ts timestamp_ntz, "
            "start_lat double, start_lon double, end_lat double, end_lon double, mode string, distance_m double, "
            "route_s double, geometry array<array<double>>, distance_source string, duration_s double, "
            "speed_kmh double")
    df = spark.createDataFrame(rows, cols)
    out = tr.pseudonymize_clean(df, "secret-a").collect()
    assert len(out) == 1
    r = out[0]
    assert r.start_ts == datetime(2026, 5, 4, 10, 0) and r.end_ts == datetime(2026, 5, 4, 10, 30)
    assert (r.start_lat, r.start_lon, r.end_lat, r.end_lon) == (52.123, 13.456, 52.124, 13.458)
    other = tr.pseudonymize_clean(df, "secret-b").first()
    assert r.trip_id != other.trip_id and "v1" not in r.trip_id
    assert tr.pseudonymize_raw(df.drop("duration_s", "speed_kmh"), "s").select(F.countDistinct("trip_id")).first()[0] == 2
    plan = tr.pseudonymize_clean(df, "secret-a")._jdf.queryExecution().toString()
    assert "salt" in plan and "secret-a" not in plan


def test_a_period_with_open_and_closed_ends(spark):
    days = [datetime(2026, 6, day) for day in (1, 2, 3)]
    df = spark.createDataFrame([(d,) for d in [*days, None]], "start_ts timestamp_ntz")
    found = {c: [r[0].day for r in tr.within_period(df, days[0], days[2], c).sort("start_ts").collect()] for c in ("both", "start", "end", "neither")}
    assert found == {"both": [1, 2, 3], "start": [1, 2], "end": [2, 3], "neither": [2]}
    assert tr.within_period(df, end=days[1]).count() == 2 and tr.within_period(df).count() == 4
