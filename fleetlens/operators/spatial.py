"""Spatial joins and layers without a geometry library.

Zones are ``array<array<array<array<double>>>>``: parts, rings (first the outer
ring, then holes) and closed ``[lon, lat]`` vertex lists. A point lies in a zone
when it lies inside or on the outer ring of some part and not strictly inside
one of that part's holes; a point on an edge shared by two zones lies in both.

Point-in-zone is an equi-join on a grid cell (each zone part is listed under
every cell its bounding box touches), a bounding-box filter, and an exact ray
casting test over the rings' edges, which are listed once per zone part.
Points are deduplicated before the test, since published positions are rounded
and repeat heavily.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.config import EARTH_RADIUS_M
from fleetlens.functions.geo import haversine_m, mercator_x, mercator_y


def ring_edges(rings: str = "rings") -> Column:
    """The edges ``(x1, y1, x2, y2)`` of each closed ring, as the tests below read them."""
    return F.expr(f"transform({rings}, r -> zip_with(slice(r, 1, greatest(size(r) - 1, 0)), slice(r, 2, greatest(size(r) - 1, 0)), "
                  "(a, b) -> named_struct('x1', a[0], 'y1', a[1], 'x2', b[0], 'y2', b[1])))")


def _inside_sql(edges: str, px: str, py: str) -> str:
    """True if a ray from the point towards +x crosses an odd number of edges."""
    return (f"size(filter({edges}, e -> (e.y1 > {py}) != (e.y2 > {py}) "
            f"AND {px} < e.x1 + (e.x2 - e.x1) * ({py} - e.y1) / (e.y2 - e.y1))) % 2 = 1")


def _on_edge_sql(edges: str, px: str, py: str) -> str:
    """True if the point lies on an edge: within its box and exactly collinear."""
    return (f"exists({edges}, e -> {py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) "
            f"AND {px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
            f"AND (e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1) = 0)")


def point_in_rings(edges: str = "edges", px: str = "px", py: str = "py") -> Column:
    """True if (px, py) is in or on the outer ring and not strictly inside a hole; ``edges`` as from ``ring_edges``."""
    outer, holes = f"element_at({edges}, 1)", f"slice({edges}, 2, greatest(size({edges}) - 1, 0))"
    return F.expr(f"({_inside_sql(outer, px, py)} OR {_on_edge_sql(outer, px, py)}) AND "
                  f"NOT exists({holes}, h -> {_inside_sql('h', px, py)} AND NOT {_on_edge_sql('h', px, py)})")


def zone_parts(zones: DataFrame) -> DataFrame:
    """One row per zone part with its rings and bounding box."""
    parts = zones.select("zone_id", "zone_name", "district", F.posexplode("polygons").alias("part_no", "rings"))
    outer = F.get(F.col("rings"), 0)
    return parts.withColumns({
        "min_lon": F.array_min(F.transform(outer, lambda v: v[0])),
        "max_lon": F.array_max(F.transform(outer, lambda v: v[0])),
        "min_lat": F.array_min(F.transform(outer, lambda v: v[1])),
        "max_lat": F.array_max(F.transform(outer, lambda v: v[1])),
    })


def zone_cell_index(zones: DataFrame, cell_deg: float) -> DataFrame:
    """Each zone part listed under every grid cell its bounding box touches.

    The index depends only on the zone table and the cell size, not on the facts.
    """
    parts = zone_parts(zones)
    cx = F.sequence(F.floor(F.col("min_lon") / cell_deg), F.floor(F.col("max_lon") / cell_deg))
    cy = F.sequence(F.floor(F.col("min_lat") / cell_deg), F.floor(F.col("max_lat") / cell_deg))
    return (parts.withColumn("cx", F.explode(cx)).withColumn("cy", F.explode(cy))
            .select("cx", "cy", "zone_id", "part_no", ring_edges().alias("edges"), "min_lon", "max_lon", "min_lat", "max_lat"))


def locate_points(points: DataFrame, zones: DataFrame, cell_deg: float = 0.01,
                  lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Distinct ``(lat, lon)`` of ``points`` matched to every zone containing them.

    Returns ``(lat, lon, zone_id)``; points in no zone are absent.
    """
    pts = points.select(F.col(lat).alias("py"), F.col(lon).alias("px")).filter(
        F.col("py").isNotNull() & F.col("px").isNotNull()).distinct()
    pts = pts.withColumns({"cx": F.floor(F.col("px") / cell_deg), "cy": F.floor(F.col("py") / cell_deg)})
    idx = zone_cell_index(zones, cell_deg)
    cand = pts.join(idx, on=["cx", "cy"]).filter(
        F.col("px").between(F.col("min_lon"), F.col("max_lon")) & F.col("py").between(F.col("min_lat"), F.col("max_lat")))
    hits = cand.filter(point_in_rings("edges", "px", "py"))
    return hits.select(F.col("py").alias(lat), F.col("px").alias(lon), "zone_id").distinct()


def assign_zone(df: DataFrame, zones: DataFrame, lat: str, lon: str, how: str = "inner",
                zone_col: str = "zone_id", cell_deg: float = 0.01) -> DataFrame:
    """Rows of ``df`` with every zone containing ``(lat, lon)``.

    ``how="inner"`` drops points in no zone; ``"left"`` keeps them with a NULL zone.
    A point on a shared edge yields one row per zone.
    """
    located = locate_points(df.select(lat, lon), zones, cell_deg, lat, lon).withColumnRenamed("zone_id", zone_col)
    return df.join(located, on=[lat, lon], how=how)


# --- Transit stop catchments -------------------------------------------------

def within_catchment(points: DataFrame, stops: DataFrame, radius: float = 100.0,
                     lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Distinct ``(lat, lon)`` of ``points`` with every stop whose Mercator
    circle of ``radius`` holds them: ``(lat, lon, stop_id)``.

    Equi-join on Mercator cells of the radius (each stop listed under its 3x3
    neighbourhood), then an exact squared-distance test.
    """
    pts = (points.select(F.col(lat).alias("_plat"), F.col(lon).alias("_plon"))
           .filter(F.col("_plat").isNotNull() & F.col("_plon").isNotNull()).distinct()
           .withColumns({"_x": mercator_x("_plon"), "_y": mercator_y("_plat")})
           .withColumns({"cx": F.floor(F.col("_x") / radius), "cy": F.floor(F.col("_y") / radius)}))
    offs = F.array(F.lit(-1), F.lit(0), F.lit(1))
    st = (stops.select("stop_id", mercator_x("lon").alias("_sx"), mercator_y("lat").alias("_sy"))
          .withColumn("_dx", F.explode(offs)).withColumn("_dy", F.explode(offs))
          .select("stop_id", "_sx", "_sy",
                  (F.floor(F.col("_sx") / radius) + F.col("_dx")).alias("cx"),
                  (F.floor(F.col("_sy") / radius) + F.col("_dy")).alias("cy")))
    d2 = F.pow(F.col("_x") - F.col("_sx"), 2) + F.pow(F.col("_y") - F.col("_sy"), 2)
    return (pts.join(st, on=["cx", "cy"]).filter(d2 <= radius * radius)
            .select(F.col("_plat").alias(lat), F.col("_plon").alias(lon), "stop_id"))


# --- Kernel density -----------------------------------------------------------

def endpoint_density(points: DataFrame, cells_in_zones: DataFrame, cell_lat: float = 0.005,
                     cell_lon: float = 0.008, bandwidth_m: float = 250.0, cutoff_sigmas: float = 4.0) -> DataFrame:
    """Gaussian kernel density per grid cell: ``(cell_i, cell_j, density)`` per m².

    Points are first counted per distinct position (weights); each position then
    contributes to the cells whose centre lies within ``cutoff_sigmas`` bandwidths,
    which bounds the error by ``n * exp(-cutoff²/2) / (2πh²)``. ``cells_in_zones``
    lists the output cells ``(cell_i, cell_j)``; cells without contributions get 0.
    """
    h = bandwidth_m
    reach = cutoff_sigmas * h
    m_lat = EARTH_RADIUS_M * math.pi / 180.0
    di_max = int(math.ceil(reach / (m_lat * cell_lat))) + 1
    # The widest longitude reach at 85 degrees latitude is far beyond any city.
    w = (points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("w"))
         .withColumns({"_i": F.floor(F.col("lat") / cell_lat), "_j": F.floor(F.col("lon") / cell_lon)}))
    dj_max = F.ceil(F.lit(reach) / (F.lit(m_lat * cell_lon) * F.cos(F.radians(F.abs(F.col("lat")) + F.lit(cell_lat))))) + 1
    expanded = (w.withColumn("di", F.explode(F.sequence(F.lit(-di_max), F.lit(di_max))))
                .withColumn("dj", F.explode(F.sequence(-dj_max.cast("int"), dj_max.cast("int"))))
                .select("lat", "lon", "w", (F.col("_i") + F.col("di")).alias("cell_i"),
                        (F.col("_j") + F.col("dj")).alias("cell_j")))
    clat = (F.col("cell_i") + 0.5) * cell_lat
    clon = (F.col("cell_j") + 0.5) * cell_lon
    d = haversine_m("lat", "lon", clat, clon)
    contrib = (expanded.withColumn("_d", d).filter(F.col("_d") <= reach)
               .withColumn("_k", F.col("w") * F.exp(-F.pow(F.col("_d"), 2) / (2 * h * h)) / (2 * math.pi * h * h)))
    sums = contrib.groupBy(F.col("cell_i").cast("int").alias("cell_i"), F.col("cell_j").cast("int").alias("cell_j")) \
        .agg(F.sum("_k").alias("density"))
    return (cells_in_zones.join(sums, on=["cell_i", "cell_j"], how="left")
            .select("cell_i", "cell_j", F.coalesce("density", F.lit(0.0)).alias("density")))


def grid_cells_in_zones(zones: DataFrame, cell_lat: float = 0.005, cell_lon: float = 0.008) -> DataFrame:
    """Grid cells ``(cell_i, cell_j, lat, lon)`` whose centre lies in or on some zone."""
    parts = zone_parts(zones)
    ci = F.sequence(F.floor(F.col("min_lat") / cell_lat) - 1, F.floor(F.col("max_lat") / cell_lat) + 1)
    cj = F.sequence(F.floor(F.col("min_lon") / cell_lon) - 1, F.floor(F.col("max_lon") / cell_lon) + 1)
    cells = (parts.select(F.explode(ci).alias("cell_i"), "min_lon", "max_lon")
             .select("cell_i", F.explode(cj).alias("cell_j")).distinct()
             .withColumns({"lat": (F.col("cell_i") + 0.5) * cell_lat, "lon": (F.col("cell_j") + 0.5) * cell_lon}))
    inside = locate_points(cells, zones).select("lat", "lon").distinct()
    return cells.join(inside, on=["lat", "lon"], how="left_semi") \
        .select(F.col("cell_i").cast("int").alias("cell_i"), F.col("cell_j").cast("int").alias("cell_j"), "lat", "lon")


# --- Polling grid -------------------------------------------------------------

def coverage_grid(zones: DataFrame, radius_m: float = 500.0, deg_per_m: float = 0.0000089,
                  cos_factor: float = 0.018) -> DataFrame:
    """Polling centres covering each district's bounding box with two staggered lattices.

    With ``c = 2·radius·deg_per_m`` and ``f = cos(south·cos_factor)`` (the original
    planning constants, where 0.018 stands in for π/180), lattice 1 has latitudes
    ``south + i·c`` below ``north`` and longitudes ``west + j·c/f`` below ``east``;
    lattice 2 repeats the same counts shifted by ``c/2`` and ``c/(2f)``.
    """
    c = 2 * radius_m * deg_per_m
    verts = zones.select("district", F.explode(F.flatten(F.flatten("polygons"))).alias("v"))
    box = verts.groupBy("district").agg(
        F.min(F.col("v")[1]).alias("south"), F.max(F.col("v")[1]).alias("north"),
        F.min(F.col("v")[0]).alias("west"), F.max(F.col("v")[0]).alias("east"))
    f = F.cos(F.col("south") * cos_factor)
    n_i = F.size(F.filter(F.sequence(F.lit(0), F.ceil((F.col("north") - F.col("south")) / c).cast("int") + 1),
                          lambda i: F.col("south") + i * c < F.col("north")))
    n_j = F.size(F.filter(F.sequence(F.lit(0), F.ceil((F.col("east") - F.col("west")) * f / c).cast("int") + 1),
                          lambda j: F.col("west") + j * c / f < F.col("east")))
    g = (box.withColumns({"n_i": n_i, "n_j": n_j, "f": f})
         .filter((F.col("n_i") > 0) & (F.col("n_j") > 0))
         .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n_i") - 1)))
         .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("n_j") - 1)))
         .withColumn("lattice", F.explode(F.array(F.lit(1), F.lit(2)))))
    lat = F.when(F.col("lattice") == 1, F.col("south") + F.col("i") * c) \
        .otherwise(F.col("south") + c / 2 + F.col("i") * c)
    lon = F.when(F.col("lattice") == 1, F.col("west") + F.col("j") * c / F.col("f")) \
        .otherwise(F.col("west") + c / (2 * F.col("f")) + F.col("j") * c / F.col("f"))
    return g.select("district", F.col("lattice").cast("int").alias("lattice"), F.col("i").cast("int").alias("i"),
                    F.col("j").cast("int").alias("j"), lat.alias("lat"), lon.alias("lon"))


def flatten_zone_parts(zones: DataFrame) -> DataFrame:
    """One row per zone part, keeping the zone's attributes."""
    return zones.select("zone_id", F.posexplode("polygons").alias("part_no", "rings"), "zone_name", "district") \
        .select("zone_id", F.col("part_no").cast("int").alias("part_no"), "zone_name", "district", "rings")
