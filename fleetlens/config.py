"""Thresholds, boxes and constants shared by the operators.

The defaults suit the city of the sample tables; every operator takes a
``Settings`` so a team can tune them per city.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Mean earth radius (IUGG) used for haversine distances, in metres.
EARTH_RADIUS_M = 6_371_008.8
# WGS 84 semi-major axis and first eccentricity, for the Mercator projection.
WGS84_A = 6_378_137.0
WGS84_E = 0.0818191908426


@dataclass(frozen=True)
class Box:
    """Inclusive latitude/longitude rectangle."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


@dataclass(frozen=True)
class Settings:
    # City box used when cleaning trips (both endpoints must lie inside).
    city_box: Box = field(default_factory=lambda: Box(52.3, 52.7, 13.0, 13.8))
    # Narrower box of the daily export job (east edge 13.7).
    export_box: Box = field(default_factory=lambda: Box(52.3, 52.7, 13.0, 13.7))
    # A longitude above this value means the axes were stored swapped.
    swap_lon_above: float = 40.0
    # The daily export tests the latitude instead: below this value it is swapped.
    export_swap_lat_below: float = 15.0
    # Decimal digits of the grid that decides whether a bike moved (lat, lon).
    move_digits: tuple[int, int] = (3, 4)
    # Cleaning thresholds.
    max_trip_s: float = 86_400.0
    study_start: str = "2019-04-01 00:00:00"
    min_distance_m: float = 200.0
    max_speed_kmh: float = 30.0
    dropped_start_hours: tuple[int, ...] = (4,)
    drop_last_trip: bool = True
    # Provider left out of the clean public dataset.
    private_provider: int = 2
    # Publication coarsening.
    coarse_minutes: int = 15
    coarse_digits: int = 3
    # Hours of history per window chunk: bounds the work of one vehicle in one task.
    chunk_hours: int = 72
    # Catchment radius around transit stops, in Mercator units.
    stop_radius: float = 100.0
    # Grid cell, in degrees, of the zone lookup index.
    zone_cell_deg: float = 0.01
