"""Clean tracks on a common clock and on a map grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.functions.geo import degrees_east
from vesseltrack.functions.timeutil import utc_day
from vesseltrack.operators.neighbours import with_neighbours
from vesseltrack.operators.sessions import ORDER, VESSEL, bucket_of


def positions_at_instants(clean: DataFrame, every_ms: int) -> DataFrame:
    """Interpolated positions at whole multiples of ``every_ms``: ``mmsi, session_start, t, lat, lon``.

    Each clean point covers the instants from its own time to just before its successor's, the
    last one of a session only its own. Between two points latitude and longitude are linear in
    time, longitude the short way round, eastward if both ways are equal. Points need valid
    positions; those whose time no timestamp holds are left out."""
    x = with_neighbours(clean.where("ts IS NOT NULL"), [VESSEL], bucket_of(clean), ORDER,
                        ["session_start", "ts_ms", "lat", "lon"], ahead=1, back=0, prefix="_q")
    q = F.when(F.col("_q_next1.session_start") == F.col("session_start"), F.col("_q_next1"))
    x = x.withColumn("_q", q)
    start, end = F.col("ts_ms"), F.coalesce(F.col("_q.ts_ms"), F.col("ts_ms") + 1)
    first = start + F.pmod(-start, F.lit(every_ms))
    count = F.expr(f"greatest(0L, (_end - 1 - _first + {every_ms}) div {every_ms})")
    x = x.withColumn("_first", first).withColumn("_end", end).where(F.col("_first") < F.col("_end")).withColumn("_count", count)
    x = x.withColumn("_t", F.explode(F.sequence(F.col("_first"), F.col("_first") + (F.col("_count") - 1) * every_ms, F.lit(every_ms).cast("bigint"))))
    share = F.coalesce((F.col("_t") - start) / (F.col("_q.ts_ms") - start), F.lit(0.0))
    east = degrees_east(F.col("lon"), F.col("_q.lon"))
    lon = F.when(F.col("_t") == start, F.col("lon")).otherwise(F.col("lon") + share * east)
    lat = F.when(F.col("_t") == start, F.col("lat")).otherwise(F.col("lat") + share * (F.col("_q.lat") - F.col("lat")))
    return x.select(VESSEL, "session_start", F.timestamp_millis("_t").alias("t"), lat.alias("lat"),
                    F.when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon).alias("lon"))


def traffic_map(clean: DataFrame, cell_deg: float) -> DataFrame:
    """Points, vessels and pauses per UTC day and grid cell of ``cell_deg`` degrees:
    ``day, cell_y, cell_x, n_points, n_vessels, n_pauses``.

    Cells are numbered from latitude and longitude 0 northward and eastward; an edge belongs to
    the cell north or east of it. Points are counted per vessel first, so that vessels are
    counted exactly without moving points."""
    cell = ["day", "cell_y", "cell_x"]
    x = clean.select(VESSEL, "is_pause", utc_day(F.col("ts")).alias("day"),
                     *[F.floor(F.col(c) / F.lit(cell_deg)).cast("int").alias(n) for c, n in (("lat", "cell_y"), ("lon", "cell_x"))])
    per_vessel = x.groupBy(*cell, VESSEL).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_pause").alias("p"))
    return per_vessel.groupBy(*cell).agg(F.sum("n").alias("n_points"), F.count(F.lit(1)).alias("n_vessels"), F.sum("p").alias("n_pauses"))
