"""Distances between parked bikes."""

import math
import time

import numpy as np

from fleetlens.config import EARTH_RADIUS_M
from fleetlens.operators.spacing import nearest_other_m, spacing_at_ticks


def brute(lat, lon):
    phi, lam = np.radians(lat), np.radians(lon)
    h = (np.sin((phi[:, None] - phi) / 2) ** 2 + np.cos(phi[:, None]) * np.cos(phi) * np.sin((lam[:, None] - lam) / 2) ** 2)
    np.fill_diagonal(h, 1)
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(h.min(axis=1)))


def test_nearest_other_equals_all_pairs():
    rnd = np.random.default_rng(3)
    lat, lon = rnd.normal(52.5, 0.05, 900).round(4), rnd.normal(13.4, 0.08, 900).round(4)
    # Some stand together, some far outside the city.
    lat[:40], lon[:40] = lat[40:80], lon[40:80]
    lat[-3:], lon[-3:] = (0, 13.4, 52.5), (0, 52.5, 17)
    assert np.allclose(nearest_other_m(lat, lon), brute(lat, lon), rtol=1e-9, atol=1e-6)
    assert np.isnan(nearest_other_m(lat[:1], lon[:1])).all()


def test_a_dense_fleet_takes_no_all_pairs_comparison():
    rnd = np.random.default_rng(5)
    start = time.monotonic()
    nearest_other_m(rnd.normal(52.5, 0.02, 200_000), rnd.normal(13.4, 0.02, 200_000))
    assert time.monotonic() - start < 30


def test_spacing_per_instant(spark):
    rows = [(0, 7, 52.5, 13.4), (2, 3, 52.5, 13.41), (3, 3, None, None), (9, 9, 52.5, 13.4)]
    stays = spark.createDataFrame(rows, "first long, last long, start_lat double, start_lon double")
    got = {r.k: tuple(r)[1:] for r in spacing_at_ticks(stays).collect()}
    alone = (1, None, None, None)
    assert {k: got[k] for k in got if k not in (2, 3)} == dict.fromkeys((0, 1, 4, 5, 6, 7, 9), alone)
    apart = float(brute(np.array([52.5, 52.5]), np.array([13.4, 13.41]))[0])
    assert [got[k][0] for k in (2, 3)] == [2, 3]
    assert all(math.isclose(x, apart, rel_tol=1e-9) for k in (2, 3) for x in got[k][1:])
