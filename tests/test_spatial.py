"""Point-in-zone, catchment, clipping and density against brute force."""

import math
import random

from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_m
from fleetlens.operators import spatial as sp
from fleetlens.operators.clipping import clip_polygon, clip_to_rectangle, signed_area

# Made-up planning areas: a square with a square hole, an enclave filling the
# hole, a neighbour sharing an edge, and a two-part zone.
SQUARE = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
HOLE = [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]
ZONES = [
    ("A", "g1", "Alpha", "D1", [[SQUARE, HOLE]]),
    ("B", "g2", "Beta", "D1", [[HOLE]]),
    ("C", "g3", "Gamma", "D2", [[[[4.0, 0.0], [6.0, 0.0], [5.0, 3.0], [4.0, 0.0]]]]),
    ("E", "g4", "Alpha", "D2", [[[[7.0, 0.0], [8.0, 0.0], [8.0, 1.0], [7.0, 0.0]]],
                                [[[7.0, 2.0], [8.0, 2.0], [7.5, 3.0], [7.0, 2.0]]]]),
]


def zones(spark):
    return spark.createDataFrame(ZONES, "zone_id string, gml_id string, zone_name string, district string, "
                                        "polygons array<array<array<array<double>>>>")


def ring_status(x, y, ring):
    inside, edge = False, False
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        if (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0 and min(x1, x2) <= x <= max(x1, x2) \
                and min(y1, y2) <= y <= max(y1, y2):
            edge = True
        if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
            inside = not inside
    return inside, edge


def brute(x, y):
    out = set()
    for zid, _, _, _, parts in ZONES:
        for rings in parts:
            i, e = ring_status(x, y, rings[0])
            if (i or e) and not any(a and not b for a, b in (ring_status(x, y, h) for h in rings[1:])):
                out.add(zid)
    return out


def test_point_in_zone_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(rnd.randint(-2, 36) / 4.0, rnd.randint(-2, 16) / 4.0) for _ in range(400)]
    pts += [(1.5, 1.5), (1.0, 1.5), (4.0, 2.0), (4.0, 0.0), (0.0, 0.0), (7.5, 2.5), (5.0, 3.0), (9.0, 9.0)]
    df = spark.createDataFrame([(y, x) for x, y in set(pts)], "lat double, lon double")
    got = {}
    for r in sp.locate_points(df, zones(spark), cell_deg=1.0).collect():
        got.setdefault((r.lon, r.lat), set()).add(r.zone_id)
    for x, y in set(pts):
        assert got.get((x, y), set()) == brute(x, y), (x, y)


def test_assign_zone_left_keeps_outside_points(spark):
    df = spark.createDataFrame([(1, 9.0, 9.0), (2, 1.5, 1.5)], "id int, lat double, lon double")
    rows = sp.assign_zone(df, zones(spark), "lat", "lon", "left", cell_deg=1.0).collect()
    assert sorted((r.id, r.zone_id) for r in rows) == [(1, None), (2, "B")]


def test_clip_area_and_membership(spark):
    z = zones(spark).filter(F.col("zone_id") == "A").select("zone_id", "polygons")
    out = clip_to_rectangle(z, 0.5, 3.0, 0.5, 1.5).first()
    # Rectangle area 2.5*1.0 minus the hole's part (1x0.5).
    assert math.isclose(out.area, 2.5 - 0.5, rel_tol=1e-9)
    clipped = spark.createDataFrame([("A", "g", "n", "d", out.polygons)],
                                    "zone_id string, gml_id string, zone_name string, district string, "
                                    "polygons array<array<array<array<double>>>>")
    # Inside; in the hole; on the hole's edge; above the rectangle; on the rectangle's edge.
    probe = spark.createDataFrame([(1.0, 0.75), (1.25, 1.5), (1.25, 1.0), (1.75, 1.0), (1.5, 2.5)],
                                  "lat double, lon double")
    inside = {(r.lon, r.lat) for r in sp.locate_points(probe, clipped, cell_deg=1.0).collect()}
    assert inside == {(0.75, 1.0), (1.0, 1.25), (2.5, 1.5)}


def inside(x, y, rings):
    (outer, _), holes = ring_status(x, y, rings[0]), [ring_status(x, y, h)[0] for h in rings[1:]]
    return outer and not any(holes)


def test_a_zone_cut_across_its_arms_falls_into_two():
    arms = [[0.0, 0.0], [6.0, 0.0], [6.0, 4.0], [4.0, 4.0], [4.0, 1.0], [2.0, 1.0], [2.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
    parts = clip_polygon([arms], -1.0, 7.0, 2.0, 3.0)
    assert sorted((min(p[0]), max(p[0])) for p in parts) == [([0.0, 2.0], [2.0, 3.0]), ([4.0, 2.0], [6.0, 3.0])]
    # Cut along the edge between the arms, which lies on the rectangle's border.
    assert len(clip_polygon([arms], -1.0, 7.0, 1.0, 3.0)) == 2


def test_clipping_keeps_membership_of_random_zones():
    rnd = random.Random(11)
    for _ in range(60):
        turns = [2 * math.pi * k / 24 for k in range(24)]
        outer = [[math.cos(t) * r, math.sin(t) * r] for t in turns for r in [rnd.uniform(1.0, 4.0)]]
        hole = [[math.cos(t) * r, math.sin(t) * r] for t in turns[::3] for r in [rnd.uniform(0.2, 0.9)]]
        rings = [[*r, r[0]] for r in (outer[::rnd.choice([1, -1])], hole[::rnd.choice([1, -1])])]
        west, south = rnd.uniform(-3, 0.5), rnd.uniform(-3, 0.5)
        east, north = west + rnd.uniform(0.3, 4), south + rnd.uniform(0.3, 4)
        parts = clip_polygon(rings, west, east, south, north)
        for _ in range(200):
            x, y = rnd.uniform(-4, 4), rnd.uniform(-4, 4)
            want = inside(x, y, rings) and west < x < east and south < y < north
            assert sum(inside(x, y, part) for part in parts) == want
        assert all(signed_area(part[0][:-1]) > 0 for part in parts)


def test_catchment_matches_brute_force(spark):
    rnd = random.Random(3)
    pts = [(52.5 + rnd.random() * 0.01, 13.4 + rnd.random() * 0.01) for _ in range(300)]
    stops = [(f"s{i}", 52.5 + rnd.random() * 0.01, 13.4 + rnd.random() * 0.01) for i in range(40)]
    pdf = spark.createDataFrame(pts, "lat double, lon double")
    sdf = spark.createDataFrame(stops, "stop_id string, lat double, lon double")
    got = {(r.lat, r.lon, r.stop_id) for r in sp.within_catchment(pdf, sdf, 100.0).collect()}
    a, e = 6378137.0, 0.0818191908426

    def merc(lat, lon):
        s = math.sin(math.radians(lat))
        return a * math.radians(lon), a * (math.atanh(s) - e * math.atanh(e * s))

    want = set()
    for lat, lon in set(pts):
        x, y = merc(lat, lon)
        for sid, slat, slon in stops:
            sx, sy = merc(slat, slon)
            if (x - sx) ** 2 + (y - sy) ** 2 <= 100.0 ** 2:
                want.add((lat, lon, sid))
    assert got == want


def test_density_is_close_to_exact_sum(spark):
    rnd = random.Random(5)
    pts = [(52.50 + rnd.random() * 0.02, 13.40 + rnd.random() * 0.03) for _ in range(200)]
    pdf = spark.createDataFrame(pts, "lat double, lon double")
    cells = spark.createDataFrame([(i, j) for i in range(10499, 10506) for j in range(1674, 1681)],
                                  "cell_i int, cell_j int")
    got = {(r.cell_i, r.cell_j): r.density for r in sp.endpoint_density(pdf, cells).collect()}
    h = 250.0
    bound = len(pts) * math.exp(-8) / (2 * math.pi * h * h)
    for (i, j), dens in got.items():
        clat, clon = (i + 0.5) * 0.005, (j + 0.5) * 0.008
        exact = 0.0
        for lat, lon in pts:
            p1, p2 = math.radians(lat), math.radians(clat)
            aa = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(clon - lon) / 2) ** 2
            d = 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, aa)))
            exact += math.exp(-d * d / (2 * h * h)) / (2 * math.pi * h * h)
        assert abs(dens - exact) <= max(1e-3 * exact, bound)


def test_flatten_parts_keeps_attributes(spark):
    rows = sp.flatten_zone_parts(zones(spark)).filter(F.col("zone_id") == "E").orderBy("part_no").collect()
    assert [(r.part_no, r.zone_name, r.district) for r in rows] == [(0, "Alpha", "D2"), (1, "Alpha", "D2")]


def test_haversine_known_distance(spark):
    d = spark.range(1).select(haversine_m(F.lit(52.5), F.lit(13.4), F.lit(52.5), F.lit(13.5))).first()[0]
    assert math.isclose(d, 6771.0, rel_tol=1e-3)
