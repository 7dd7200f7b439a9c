"""Great-circle leg geometry as native column expressions (degrees in, metres / degrees out)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_367_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance between two points given in degrees, used as given."""
    p1, l1, p2, l2 = F.radians(lat1), F.radians(lon1), F.radians(lat2), F.radians(lon2)
    half_dlat = F.sin((p2 - p1) / 2)
    half_dlon = F.sin((l2 - l1) / 2)
    a = half_dlat * half_dlat + F.cos(p2) * F.cos(p1) * (half_dlon * half_dlon)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(a))


def signed_bearing_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial bearing from point 1 to point 2, from north: positive eastward, negative westward."""
    p1, l1, p2, l2 = F.radians(lat1), F.radians(lon1), F.radians(lat2), F.radians(lon2)
    y = F.sin(l2 - l1) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(l2 - l1)
    return F.degrees(F.atan2(y, x))


def compass_deg(signed: Column) -> Column:
    """A signed bearing clockwise from north in [0, 360)."""
    return F.when(signed < 0, signed + 360).otherwise(signed)


def initial_bearing_deg(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial bearing from point 1 to point 2, clockwise from north in [0, 360)."""
    return compass_deg(signed_bearing_deg(lat1, lon1, lat2, lon2))


def degrees_east(lon1: Column, lon2: Column) -> Column:
    """Degrees from one longitude to another the short way round, eastward if both ways are equal."""
    east = lon2 - lon1
    return F.when(east > 180, east - 360).when(east <= -180, east + 360).otherwise(east)


def on_globe(lat: Column, lon: Column) -> list[Column]:
    """Columns ``x, y, z``: metres from the centre of the globe along three axes. Two places are
    never farther apart there than on the surface, also at the poles and the 180 degree meridian."""
    p, l, r = F.radians(lat), F.radians(lon), F.lit(EARTH_RADIUS_M)
    return [(r * F.cos(p) * F.cos(l)).alias("x"), (r * F.cos(p) * F.sin(l)).alias("y"), (r * F.sin(p)).alias("z")]


def leg_speed_kmh(distance_m: Column, dt_ms: Column) -> Column:
    """Speed over a leg in km/h with whole seconds (truncated). On zero seconds the result
    follows IEEE division: NaN when the vessel did not move, +Infinity when it did; a NaN
    distance gives NaN."""
    secs = (dt_ms / 1000).cast("bigint")
    return (F.when(F.isnan(distance_m), F.lit(float("nan")))
            .when(secs == 0, F.when(distance_m == 0, F.lit(float("nan")))
                  .otherwise(F.lit(float("inf"))))
            .otherwise(distance_m / secs.cast("double") * F.lit(3.6)))
