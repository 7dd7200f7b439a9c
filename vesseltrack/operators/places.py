"""Places where vessels stop, and their voyages from one to the next.

Stops close to each other are grouped on a grid of cubes laid through the globe, so that the
poles and the 180 degree meridian need no special care. A cube is small enough that all stops
in it are linked, so a berth used by very many vessels is one node of the graph, not all pairs
of its stops. Two cubes near each other are linked once one pair of stops near enough is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesseltrack.functions.geo import haversine_m, on_globe
from vesseltrack.operators.components import connected_components
from vesseltrack.operators.feed_checks import valid_positions
from vesseltrack.operators.neighbours import fill_forward, with_neighbours
from vesseltrack.operators.sessions import ORDER, VESSEL, bucket_of
from vesseltrack.session import stored

# Stops at most this far apart belong to the same area.
SAME_AREA_M = 200.0
# Cubes per linking distance: the diagonal of a cube stays below that distance.
CUBES_PER_LINK = 1.75
# Cubes look for near ones up to so many cubes away, within blocks of so many cubes a side.
REACH, BLOCK = 2, 8
# Each finer look at two cubes cuts their sides into this many parts. Powers of two keep edges exact.
FINER = 4
# Slack for rounding, and the side below which all positions of a cube count as one.
SLACK_M = 1e-6
AXES = "xyz"


def _cube(side: float) -> Column:
    return F.struct(*[F.floor(F.col(c) / F.lit(side)).alias(c) for c in AXES])


def _boxes(positions: DataFrame, side: float, wide_side: float, name: str) -> DataFrame:
    """Bounds of the positions in every cube, one of the positions, and whether it is the only
    one. ``wide`` is the larger cube around each, ``name`` the prefix of all columns."""
    at = F.struct("lat", "lon")
    box = (positions.groupBy(_cube(wide_side).alias("wide"), _cube(side).alias("cube"))
           .agg(F.min(at).alias("at"), (F.min(at) == F.max(at)).alias("single"),
                *[f(c).alias(f"{n}_{c}") for c in AXES for n, f in (("min", F.min), ("max", F.max))]))
    return box.select(*[F.col(c).alias(f"{name}_{c}") for c in box.columns])


def _block(cube: str, shift: int, axis: str) -> Column:
    return F.floor((F.col(f"{cube}.{axis}") + F.lit(shift)) / F.lit(BLOCK))


def _with_blocks_in_reach(boxes: DataFrame, cube: str) -> DataFrame:
    """Each box once for every block that near cubes may lie in: about three on average, eight at most."""
    for c in AXES:
        reached = F.array_distinct(F.array(_block(cube, -REACH, c), _block(cube, REACH, c)))
        boxes = boxes.select("*", F.explode(reached).alias(f"_{c}"))
    return boxes


def _next_to(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs of different boxes whose cubes are at most ``REACH`` apart along each axis, once each.

    They meet in the block around the first one. A block holds a bounded number of cubes, however
    many stops there are."""
    a = a.select("*", *[_block("a_cube", 0, c).alias(f"_{c}") for c in AXES])
    close = F.col("a_cube") < F.col("b_cube")
    for c in AXES:
        close = close & (F.abs(F.col(f"a_cube.{c}") - F.col(f"b_cube.{c}")) <= REACH)
    keys = [f"_{c}" for c in AXES]
    return a.join(_with_blocks_in_reach(b, "b_cube"), keys).where(close).drop(*keys)


def _near_cubes(positions: DataFrame, limit_m: float) -> DataFrame:
    """Pairs ``a, b`` of different cubes that hold two positions at most ``limit_m`` apart.

    One position of each cube is tried first. Pairs it does not settle, and whose bounds do not
    rule them out, are looked at again in finer cubes, down to single positions."""
    side = limit_m / CUBES_PER_LINK
    a, b = (_boxes(positions, side, side, n) for n in "ab")
    pairs = _next_to(a, b).withColumn("a", F.col("a_cube")).withColumn("b", F.col("b_cube"))
    gap = F.sqrt(sum((F.pow(F.greatest(F.lit(0.0), F.col(f"a_min_{c}") - F.col(f"b_max_{c}"),
                                       F.col(f"b_min_{c}") - F.col(f"a_max_{c}")), F.lit(2)) for c in AXES), F.lit(0.0)))
    near = haversine_m(F.col("a_at.lat"), F.col("a_at.lon"), F.col("b_at.lat"), F.col("b_at.lon")) <= limit_m
    links = None
    while True:
        tried = stored(pairs.where(gap <= limit_m + SLACK_M)
                       .select("a", "b", "a_cube", "b_cube", near.alias("near"), (F.col("a_single") & F.col("b_single")).alias("settled")), "near-cubes")
        found = tried.where("near").select("a", "b").distinct()
        links = found if links is None else links.union(found)
        unsettled = tried.where("NOT near AND NOT settled").join(found, ["a", "b"], "left_anti")
        if side < SLACK_M or unsettled.isEmpty():
            return links
        fine = side / FINER
        pairs = (unsettled.select("a", "b", F.col("a_cube").alias("a_wide"), F.col("b_cube").alias("b_wide"))
                 .join(_boxes(positions, fine, side, "a"), "a_wide").join(_boxes(positions, fine, side, "b"), "b_wide"))
        side = fine


def with_areas(episodes: DataFrame, limit_m: float = SAME_AREA_M) -> DataFrame:
    """Stops with a valid mean position, each with its ``area``: the ``part, seq`` of the area's
    smallest stop. Stops at most ``limit_m`` apart share an area, and so do all that such links
    connect. ``episodes`` is read several times and should be a stored table."""
    valid = valid_positions(episodes.withColumn("lat", F.col("lat_mean")).withColumn("lon", F.col("lon_mean")))
    placed = valid.select("*", *on_globe(F.col("lat"), F.col("lon")))
    links = _near_cubes(placed.select("lat", "lon", *AXES).distinct(), limit_m)
    cubes = placed.groupBy(_cube(limit_m / CUBES_PER_LINK).alias("node")).agg(F.min(F.struct("part", "seq")).alias("first"))
    cubes = (cubes.join(connected_components(links), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    areas = cubes.groupBy("component").agg(F.min("first").alias("area"))
    area_of = stored(cubes.join(areas, "component").select("node", "area"), "areas")
    return (placed.withColumn("node", _cube(limit_m / CUBES_PER_LINK)).join(area_of, "node")
            .drop("node", "lat", "lon", *AXES))


def stop_areas(grouped: DataFrame) -> DataFrame:
    """One row per area of :func:`with_areas`: its stops, vessels, time stopped and mean position.

    Stops are first added up per vessel, which counts vessels exactly without moving all stops
    of a busy port to one task."""
    stopped = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1e6)
    per_vessel = grouped.groupBy("area", VESSEL).agg(
        F.count(F.lit(1)).alias("n"), F.sum(stopped).alias("s"), F.sum("lat_mean").alias("lat"), F.sum("lon_mean").alias("lon"))
    return (per_vessel.groupBy("area")
            .agg(F.sum("n").alias("n_episodes"), F.count(F.lit(1)).alias("n_vessels"), F.sum("s").alias("stopped_s"),
                 (F.sum("lat") / F.sum("n")).alias("lat"), (F.sum("lon") / F.sum("n")).alias("lon"))
            .select("area.part", "area.seq", "n_episodes", "n_vessels", "stopped_s", "lat", "lon"))


def voyages(stops: DataFrame, limit_m: float = SAME_AREA_M) -> DataFrame:
    """Each vessel's way from a stop to its next one in another area.

    ``stops`` is a stored table of :func:`vesseltrack.operators.patterns.stops_with_distances`.
    Stops without a valid mean position end no voyage; what was sailed in and after them counts
    for the voyage around them."""
    bucket = bucket_of(stops)
    grouped = with_areas(stops, limit_m).select("part", "seq", "area")
    x = stops.join(grouped, ["part", "seq"], "left")
    x = fill_forward(x, [VESSEL], bucket, ORDER, F.when(F.col("area").isNotNull(), F.struct(*ORDER)), "_from")
    here = F.col("area").isNotNull()
    sailed = F.col("after_m") + F.when(here, F.lit(0.0)).otherwise(F.col("inside_m"))
    kept = ["area", "start_ts", "end_ts", "first_m", *([bucket] if bucket else [])]
    legs = (x.where("_from IS NOT NULL").groupBy(VESSEL, "_from")
            .agg(F.sum(sailed).alias("_sailed"), F.max(F.when(here, F.struct(*kept))).alias("_stop"))
            .select(VESSEL, "_from.*", "_sailed", "_stop.*"))
    x = with_neighbours(legs, [VESSEL], bucket, ORDER, ["part", "seq", "area", "start_ts", "first_m"], back=0, ahead=1, prefix="_v")
    to = F.col("_v_next1")
    return (x.where(to["area"] != F.col("area"))
            .select(to["part"].alias("part"), to["seq"].alias("seq"), VESSEL,
                    F.col("area.part").alias("from_part"), F.col("area.seq").alias("from_seq"),
                    to["area"]["part"].alias("to_part"), to["area"]["seq"].alias("to_seq"),
                    F.col("end_ts").alias("depart_ts"), to["start_ts"].alias("arrive_ts"),
                    ((F.col("_sailed") + to["first_m"]) / F.lit(1000.0)).alias("distance_km")))
