"""Counts at instants against an inequality check per instant."""

import random
from datetime import datetime, timedelta

from fleetlens.operators import occupancy as occ

T0 = datetime(2026, 5, 4, 0, 7)
SCHEMA = "provider_id int, vehicle_id string, start_ts timestamp_ntz, end_ts timestamp_ntz"


def brute(rows, step, closed):
    starts = sorted(r[2] for r in rows)
    if len(starts) < 2:
        return {}
    t0, stop = starts[0], starts[-2]
    out = {}
    t = t0
    providers = {r[0] for r in rows}
    while t < stop:
        act = [r for r in rows if r[3] is not None and r[2] <= t and (t <= r[3] if closed else t < r[3])]
        for p in providers:
            out[(t, p)] = len({(r[0], r[1]) for r in act if r[0] == p})
        out[(t, None)] = len({(r[0], r[1]) for r in act})
        t += step
    return out


def test_counts_match_brute_force(spark):
    h = timedelta(hours=1)
    rows = [(0, "a", T0, T0 + 5 * h), (0, "a", T0 + 5 * h, T0 + 5 * h + timedelta(minutes=1)),
            (0, "b", T0 + 2 * h, T0 + 3 * h), (1, "a", T0 + h, None), (1, "c", T0 + 30 * h, T0 + 31 * h),
            (0, "a", T0 + 40 * h, T0 + 41 * h), (1, "c", T0 + 40 * h, T0 + 50 * h)]
    df = spark.createDataFrame(rows, SCHEMA)
    for closed in (True, False):
        got = {(r.tick_ts, r.provider_id): r.n for r in
               occ.fleet_at_ticks(df, occ.HOUR_US, closed_end=closed).collect()}
        assert got == brute(rows, h, closed)


def test_overlapping_intervals_of_a_vehicle_count_once(spark):
    rnd = random.Random(4)
    minute = timedelta(minutes=1)
    rows = []
    for _ in range(300):
        start = T0 + rnd.randrange(3000) * minute
        rows.append((rnd.randrange(2), rnd.choice("abcd"), start, start + rnd.randrange(400) * minute))
    df = spark.createDataFrame(rows, SCHEMA)
    for closed in (True, False):
        got = {(r.tick_ts, r.provider_id): r.n for r in occ.fleet_at_ticks(df, occ.HOUR_US, closed_end=closed).collect()}
        assert got == brute(rows, timedelta(hours=1), closed)


def test_ties_at_the_end_and_tiny_inputs(spark):
    h = timedelta(hours=1)
    rows = [(0, "a", T0, T0 + h), (0, "b", T0 + 3 * h, T0 + 4 * h), (0, "c", T0 + 3 * h, T0 + 4 * h)]
    got = occ.fleet_at_ticks(spark.createDataFrame(rows, SCHEMA), occ.HOUR_US, closed_end=False).collect()
    # The second-latest start equals the latest, so ticks run up to T0 + 2h.
    assert sorted({r.tick_ts for r in got}) == [T0, T0 + h, T0 + 2 * h]
    one = occ.fleet_at_ticks(spark.createDataFrame(rows[:1], SCHEMA), occ.HOUR_US, closed_end=False)
    assert one.count() == 0


def test_no_rows_give_no_ticks(spark):
    none = spark.createDataFrame([], "provider_id int, vehicle_id string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    for by_provider in (True, False):
        assert occ.fleet_at_ticks(none, occ.HOUR_US, closed_end=False, by_provider=by_provider).count() == 0
