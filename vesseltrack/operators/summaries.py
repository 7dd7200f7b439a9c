"""Views built on annotated or clean points: per session, per vessel, per day, synopsis.

All are group-bys with map-side partial aggregation, so a vessel or session holding a large
share of the rows is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.functions.geo import degrees_east, haversine_m
from vesseltrack.functions.timeutil import utc_day
from vesseltrack.operators.neighbours import fill_forward
from vesseltrack.operators.sessions import ORDER, VESSEL, bucket_of
from vesseltrack.schemas import FLAG_COLUMNS

SESSION_KEY = ["mmsi", "session_start"]


def _n(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def any_event(prefix_cols=FLAG_COLUMNS) -> F.Column:
    c = F.col(prefix_cols[0])
    for name in prefix_cols[1:]:
        c = c | F.col(name)
    return c


def critical_points(clean: DataFrame) -> DataFrame:
    """Clean points that mark an event; every session keeps at least its first point."""
    return (clean.filter(any_event())
            .select("part", "seq", "mmsi", "ts", "lat", "lon", "speed_kmh", "bearing_deg",
                    *FLAG_COLUMNS))


def synopsis_error(clean: DataFrame) -> DataFrame:
    """How far tracks redrawn from their critical points alone lie from the real ones:
    ``mmsi, n_points, n_kept, rms_error_m, max_error_m``.

    A dropped point is redrawn on the straight way in time between the nearest kept points of
    its session, or at the only one if the session has none on one side. Points need valid
    positions; those of sessions without a kept point are left out."""
    bucket = bucket_of(clean)
    kept = F.when(any_event(), F.struct("session_start", "ts_ms", "lat", "lon"))
    x = fill_forward(clean, [VESSEL], bucket, ORDER, kept, "_before")
    x = fill_forward(x, [VESSEL], bucket, ORDER, kept, "_after", backward=True)
    a, b = (F.when(F.col(c)["session_start"].eqNullSafe(F.col("session_start")), F.col(c)) for c in ("_before", "_after"))
    x = x.withColumn("_a", F.coalesce(a, b)).withColumn("_b", F.coalesce(b, a)).where("_a IS NOT NULL")
    a, b = F.col("_a"), F.col("_b")
    start = a["ts_ms"].cast("double")
    span = b["ts_ms"].cast("double") - start
    share = F.when(span > 0, (F.col("ts_ms").cast("double") - start) / span).otherwise(F.lit(0.0))
    away = haversine_m(F.col("lat"), F.col("lon"), a["lat"] + share * (b["lat"] - a["lat"]),
                       a["lon"] + share * degrees_east(a["lon"], b["lon"]))
    error = F.when(any_event(), F.lit(0.0)).otherwise(away)
    return (x.select(VESSEL, any_event().alias("_kept"), error.alias("_m")).groupBy(VESSEL)
            .agg(F.count(F.lit(1)).alias("n_points"), _n(F.col("_kept")).alias("n_kept"),
                 F.sqrt(F.avg(F.col("_m") * F.col("_m"))).alias("rms_error_m"), F.max("_m").alias("max_error_m")))


def session_report_counts(points: DataFrame) -> DataFrame:
    """Reports per session: ``mmsi, session_start, n_reports``."""
    return points.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("n_reports"))


def session_summaries(clean: DataFrame) -> DataFrame:
    """One row per session of clean points: span, counts, distance and top speed (NaN ignored)."""
    speed = F.col("speed_kmh")
    return clean.groupBy(*SESSION_KEY).agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_points"),
        _n(F.col("is_pause")).alias("n_pauses"),
        _n(F.col("is_speed_change")).alias("n_speed_changes"),
        _n(F.col("is_turn")).alias("n_turns"),
        F.sum("distance_m").alias("distance_m"),
        F.max(F.when(~F.isnan(speed), speed)).alias("max_speed_kmh"),
    ).select(*SESSION_KEY, "session_end", "n_points", "n_pauses", "n_speed_changes", "n_turns",
             "distance_m", "max_speed_kmh")


def session_tracks(clean: DataFrame, bucket: str = "_vbucket") -> DataFrame:
    """Each session's clean track as an ordered list of ``(ts, lat, lon)``.

    Built in two steps so no task sorts a whole long session: points are first collected and
    sorted per (session, vessel time bucket), then the per-bucket pieces, few per session, are
    put in bucket order and concatenated.
    """
    point = F.struct("ts_ms", "part", "seq", "ts", "lat", "lon")
    if bucket not in clean.columns:
        tracks = clean.groupBy(*SESSION_KEY).agg(F.transform(
            F.array_sort(F.collect_list(point)),
            lambda p: F.struct(p["ts"].alias("ts"), p["lat"].alias("lat"),
                               p["lon"].alias("lon"))).alias("points"))
        return tracks.select(*SESSION_KEY, F.size("points").cast("bigint").alias("n_points"),
                             "points")
    pieces = (clean.groupBy(*SESSION_KEY, bucket)
              .agg(F.array_sort(F.collect_list(point)).alias("_pts")))
    pieces = pieces.select(*SESSION_KEY, F.struct(
        F.col(bucket).alias("b"),
        F.transform("_pts", lambda p: F.struct(p["ts"].alias("ts"), p["lat"].alias("lat"),
                                               p["lon"].alias("lon"))).alias("pts")
    ).alias("_piece"))
    tracks = pieces.groupBy(*SESSION_KEY).agg(
        F.flatten(F.transform(F.array_sort(F.collect_list("_piece")),
                              lambda p: p["pts"])).alias("points"))
    return tracks.select(*SESSION_KEY, F.size("points").cast("bigint").alias("n_points"),
                         "points")


def daily_vessel_distance(clean: DataFrame) -> DataFrame:
    """Distance sailed and clean points per vessel per UTC day (a leg counts on the day of its
    later point)."""
    return (clean.groupBy("mmsi", utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.sum(F.col("distance_m") / F.lit(1000.0)).alias("distance_km")))


def vessel_event_counts(annotated: DataFrame) -> DataFrame:
    """Per vessel: reports, sessions, each flag, noise, and the synopsis size."""
    noisy = F.col("is_noisy")
    return annotated.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("n_reports"),
        _n(F.col("is_gap_end")).alias("n_sessions"),
        _n(F.col("is_gap_end")).alias("n_gap_end"),
        _n(F.col("is_gap_start")).alias("n_gap_start"),
        _n(F.col("is_pause")).alias("n_pause"),
        _n(F.col("is_speed_change")).alias("n_speed_change"),
        _n(F.col("is_turn")).alias("n_turn"),
        _n(noisy).alias("n_noisy"),
        _n(~noisy).alias("n_clean"),
        _n(~noisy & any_event()).alias("n_critical"),
    )


def speed_quantiles_approx(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each vessel's leg speeds (first points and
    NaN speeds left out). ``percentile_approx`` keeps a bounded sketch per vessel and returns
    observed values; with the default accuracy the rank error is at most n / 10000."""
    speed = F.col("speed_kmh")
    q = F.percentile_approx(speed, [0.5, 0.9], accuracy)
    return (clean.filter(~F.col("is_gap_end") & ~F.isnan(speed))
            .groupBy("mmsi")
            .agg(F.count(F.lit(1)).alias("n_speeds"), q.alias("_q"))
            .select("mmsi", "n_speeds", F.col("_q")[0].alias("p50_kmh"),
                    F.col("_q")[1].alias("p90_kmh")))
