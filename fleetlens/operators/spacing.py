"""How far parked bikes stand apart at regular instants.

Stays are spread over blocks of a few hours, each worked on as a group. It holds the bikes
parked at some time of its block, so a group grows with the fleet, not with the history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.config import EARTH_RADIUS_M

#: Instants in a block.
BLOCK = 6
#: Width in degrees of the first search cells; each further search has cells three times as wide.
FIRST_CELL = 0.0003
SPACING = "k long, n_parked long, mean_nn_m double, median_nn_m double, max_nn_m double"


def nearest_other_m(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Great-circle distance in metres from each point to the nearest other one; NaN for a lone point.

    A point looks at its own and the eight surrounding cells of a grid. What it finds is final if it is
    no farther than the border of these cells, or if they hold all points. The others search wider cells.
    """
    places, place, here = np.unique(lat + 1j * lon, return_inverse=True, return_counts=True)
    lat, lon = places.real, places.imag
    phi, lam = np.radians(lat), np.radians(lon)
    nearest = np.where(here > 1, 0.0, np.nan)
    waiting, cell = np.flatnonzero(here == 1), FIRST_CELL
    while len(waiting) and len(places) > 1:
        row, column = np.floor(lat / cell).astype(np.int64), np.floor(lon / cell).astype(np.int64)
        row0, column0 = row.min(), column.min()
        width = column.max() - column0 + 3
        number = (row - row0) * width + column - column0 + 1
        order = np.argsort(number, kind="stable")
        ordered, best = number[order], np.full(len(waiting), np.inf)
        for side in (-width, 0, width):
            # The three cells of a row are neighbours in the order of cell numbers.
            first = np.searchsorted(ordered, number[waiting] + side - 1, "left")
            count = np.searchsorted(ordered, number[waiting] + side + 1, "right") - first
            ends = np.cumsum(count)
            a = np.repeat(waiting, count)
            b = order[np.repeat(first - ends + count, count) + np.arange(len(a))]
            h = np.sin((phi[b] - phi[a]) / 2) ** 2 + np.cos(phi[a]) * np.cos(phi[b]) * np.sin((lam[b] - lam[a]) / 2) ** 2
            metres = np.where(a == b, np.inf, 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1))))
            some = count > 0
            if some.any():
                best[some] = np.minimum(best[some], np.minimum.reduceat(metres, (ends - count)[some]))
        y, x = lat[waiting], lon[waiting]
        r, c = row[waiting], column[waiting]
        up = np.radians(np.minimum(y - (r - 1) * cell, (r + 2) * cell - y))
        aside = np.radians(np.minimum(np.minimum(x - (c - 1) * cell, (c + 2) * cell - x), 90))
        border = EARTH_RADIUS_M * np.minimum(up, np.arcsin(np.minimum(np.cos(phi[waiting]) * np.sin(aside), 1)))
        final = (best <= border) | ((r - row0 <= 1) & (row.max() - r <= 1) & (c - column0 <= 1) & (column.max() - c <= 1))
        nearest[waiting[final]] = best[final]
        waiting, cell = waiting[~final], cell * 3
    return nearest[place]


def spacing_at_ticks(stays: DataFrame) -> DataFrame:
    """Per instant ``k``: the number of parked bikes and their mean, median and greatest distance to the nearest other one.

    ``stays`` has each stay's ``first`` and ``last`` instant, ``start_lat`` and ``start_lon``; those of one bike
    don't overlap. Bikes without a position are counted only.
    """

    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first, last, lat, lon = (rows[c].to_numpy() for c in ("first", "last", "start_lat", "start_lon"))
        out = []
        for k in range(key[0] * BLOCK, (key[0] + 1) * BLOCK):
            parked = (first <= k) & (last >= k)
            placed = parked & ~np.isnan(lat) & ~np.isnan(lon)
            if parked.any():
                metres = nearest_other_m(lat[placed], lon[placed])
                known = len(metres) > 1
                out.append((k, parked.sum(), *((f(metres) if known else None) for f in (np.mean, np.median, np.max))))
        return pd.DataFrame(out, columns=["k", "n_parked", "mean_nn_m", "median_nn_m", "max_nn_m"])

    blocks = F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))
    spread = stays.select(F.explode(blocks).alias("block"), "first", "last", "start_lat", "start_lon")
    return spread.groupBy("block").applyInPandas(block, SPACING)
