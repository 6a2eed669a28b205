"""Cutting polygons to a rectangle.

A polygon is cut by one side of the rectangle after the other. Its border falls into
chains of points within; where a chain leaves, the new border follows the cutting line
to the next place where a chain enters. A concave polygon can so fall into several.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Ring = list[list[float]]


def signed_area(ring: Ring) -> float:
    """Area of a ring without its closing point; positive if it runs anticlockwise."""
    x0, y0 = ring[0]
    return sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(ring, ring[1:] + ring[:1])) / 2


def _crossing(a: list[float], b: list[float], axis: int, bound: float) -> list[float]:
    other = a[1 - axis] + (bound - a[axis]) / (b[axis] - a[axis]) * (b[1 - axis] - a[1 - axis])
    return [bound, other] if axis == 0 else [other, bound]


def cut(rings: list[Ring], axis: int, bound: float, above: bool) -> list[Ring]:
    """The part of a polygon on one side of a line, as rings that keep their direction.

    Outer rings run anticlockwise and holes clockwise. Places where the border leaves and
    enters then take turns along the line, so the k-th of one kind belongs to the k-th
    of the other.
    """
    out, chains = [], []
    for ring in rings:
        within = [(p[axis] > bound) if above else (p[axis] < bound) for p in ring]
        if all(within):
            out.append(ring)
        for first in (i for i in range(len(ring)) if within[i] and not within[i - 1]):
            chain, at = [_crossing(ring[first - 1], ring[first], axis, bound)], first
            while within[at]:
                chain.append(ring[at])
                at = (at + 1) % len(ring)
            chains.append([*chain, _crossing(ring[at - 1], ring[at], axis, bound)])
    entries = sorted(range(len(chains)), key=lambda c: chains[c][0][1 - axis])
    exits = sorted(range(len(chains)), key=lambda c: chains[c][-1][1 - axis])
    following = dict(zip(exits, entries))
    while following:
        first, at = following.popitem()
        ring = list(chains[first])
        while at != first:
            ring += chains[at]
            at = following.pop(at)
        out.append(ring)
    return out


def _holds(ring: Ring, point: list[float]) -> bool:
    x, y = point
    sides = ((a, b) for a, b in zip(ring, ring[1:] + ring[:1]) if (a[1] > y) != (b[1] > y))
    return sum(x < a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0]) for a, b in sides) % 2 == 1


def clip_polygon(rings: list[Ring], lon_min: float, lon_max: float, lat_min: float, lat_max: float) -> list[list[Ring]]:
    """The polygons, as closed rings with the outer one first, that a rectangle leaves of one."""
    left = []
    for k, ring in enumerate(rings):
        ring = [list(p) for p in ring]
        ring = ring[:-1] if ring[0] == ring[-1] else ring
        if len(ring) > 2:
            left.append(ring if (signed_area(ring) > 0) == (k == 0) else ring[::-1])
    for axis, bound, above in ((0, lon_min, True), (0, lon_max, False), (1, lat_min, True), (1, lat_max, False)):
        left = cut(left, axis, bound, above)
    parts = [[ring] for ring in left if signed_area(ring) > 0]
    for hole in (ring for ring in left if signed_area(ring) < 0):
        # A hole may touch the outer ring in single points, so all of its points are asked.
        if parts:
            max(parts, key=lambda part: sum(_holds(part[0], p) for p in hole)).append(hole)
    return [[[*ring, ring[0]] for ring in part] for part in parts]


def clip_to_rectangle(zones: DataFrame, lon_min: float, lon_max: float, lat_min: float, lat_max: float) -> DataFrame:
    """``(zone_id, polygons, area)`` of the zones that overlap a rectangle in more than a line.

    ``polygons`` is the overlap, with closed rings; a zone's part can fall into several.
    ``area`` is in square degrees.
    """

    def clip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for zone, polygons in zip(batch["zone_id"], batch["polygons"]):
                parts = [part for rings in polygons for part in clip_polygon(list(rings), lon_min, lon_max, lat_min, lat_max)]
                rows.append((zone, parts, sum(signed_area(ring[:-1]) for part in parts for ring in part)))
            yield pd.DataFrame(rows, columns=["zone_id", "polygons", "area"])

    schema = f"zone_id {zones.schema['zone_id'].dataType.simpleString()}, polygons array<array<array<array<double>>>>, area double"
    return zones.select("zone_id", "polygons").mapInPandas(clip, schema).where(F.col("area") > 0)
