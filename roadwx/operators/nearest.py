"""Distances on the globe, and tiles that bring nearby points together in an equi-join."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwx.functions._util import as_col

EARTH_RADIUS_KM = 6371.0

#: Side of a tile in degrees: 22 km from south to north. A whole number of tiles goes round the globe.
TILE_DEGREES = 0.2
TILES_ROUND = 1800
#: Added to a search radius so that rounding never loses a point on its edge.
MARGIN_KM = 0.01


def great_circle_km(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Distance in km between two points in degrees, on a sphere."""
    lat_1, lon_1, lat_2, lon_2 = (F.radians(as_col(c)) for c in (lat_a, lon_a, lat_b, lon_b))
    half_chord = F.pow(F.sin((lat_2 - lat_1) / 2), 2) + F.cos(lat_1) * F.cos(lat_2) * F.pow(F.sin((lon_2 - lon_1) / 2), 2)
    return F.asin(F.sqrt(F.least(half_chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _rows_and_columns(lat, lon) -> tuple[Column, Column]:
    return F.floor((as_col(lat) + 90) / TILE_DEGREES), F.floor((as_col(lon) + 180) / TILE_DEGREES)


def _tile(row: Column, column: Column) -> Column:
    return (row * TILES_ROUND + F.pmod(column, F.lit(TILES_ROUND))).cast("int")


def tile_of(lat, lon) -> Column:
    """Number of the tile that holds a point, NULL without coordinates."""
    return _tile(*_rows_and_columns(lat, lon))


def tiles_within(lat, lon, km: float) -> Column:
    """Numbers of all tiles that may hold a point at most ``km`` from the given one.

    Near the poles a circle spans many tiles from west to east, at worst all of them. Coordinates
    off the globe or NULL give NULL.
    """
    angle = (km + MARGIN_KM) / EARTH_RADIUS_KM
    lat, lon = as_col(lat), as_col(lon)
    narrow = F.cos(F.radians(lat)) > F.lit(min(angle * 1.001, pi / 2)).cast("double")
    height = F.lit(angle * 180 / pi)
    width = F.when(narrow, F.degrees(F.asin(F.least(F.sin(F.lit(angle)) / F.cos(F.radians(lat)), F.lit(1.0))))).otherwise(F.lit(180.0))
    (south, west), (north, east) = _rows_and_columns(lat - height, lon - width), _rows_and_columns(lat + height, lon + width)
    columns = F.sequence(west, F.least(east, west + TILES_ROUND - 1))
    tiles = F.flatten(F.transform(F.sequence(south, north), lambda row: F.transform(columns, lambda column: _tile(row, column))))
    return F.when(lat.between(-90, 90) & lon.between(-180, 180), tiles)
