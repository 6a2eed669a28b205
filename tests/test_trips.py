"""Cleaning of trips: order of the work and rows with nulls."""

from datetime import datetime, timedelta

from fleetlens.operators import trips as tr
from fleetlens.sources.tables import SEGMENT_FILE

ROUTES = ("profile string, start_lat double, start_lon double, end_lat double, end_lon double, requested_at timestamp_ntz, "
          "request_id long, distance_m double, route_s double, geometry array<array<double>>")
T0 = datetime(2026, 5, 4, 12)


def plausible(spark):
    end = T0 + timedelta(minutes=20)
    good = (1, "7", 0, T0, end, 52.5, 13.4, 52.51, 13.41, "trip")
    changed = [{}, {3: None}, {4: None}, {5: None}, {8: None}, {9: None}, {9: "accessible"}, {1: None}]
    rows = [tuple(change.get(k, v) for k, v in enumerate((i, *good[1:]))) for i, change in enumerate(changed)]
    routes = spark.createDataFrame([("bike", *good[5:9], T0, 1, 1500.0, 300.0, None)], ROUTES)
    return tr.plausible_trips(tr.attach_routes(spark.createDataFrame(rows, SEGMENT_FILE), routes))


def test_trips_without_a_time_or_place_are_not_plausible(spark):
    assert {r.obs_id: r.distance_m for r in plausible(spark).collect()} == {0: 1500.0, 7: 1500.0}


def test_parked_periods_are_dropped_before_routes_are_attached(spark):
    above, below = plausible(spark)._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")
    segments = below.split("Aggregate")[0]
    assert "distance_m" in above and "= trip)" in segments and "hour(start_ts" in segments
