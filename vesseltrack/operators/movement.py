"""Leg values and movement flags of every report, then noise removal.

Each non-first report of a session pairs with the report just before it, noisy or not:
distance (haversine), speed over whole seconds and initial bearing. Its speed and bearing are
compared with the predecessor's (0 and 0 when the predecessor opened the session) to flag a
pause, a speed change, a turn and noise. A session's first report keeps speed 0, bearing 0 and
false flags. Comparisons follow IEEE rules: NaN compares false, +Infinity exceeds every limit.

A row depends only on itself and the two reports before it, so one neighbour pass with two
predecessors computes everything without recursion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesseltrack.config import ANNOTATION_GAP_MS, Thresholds
from vesseltrack.functions.epoch import elapsed_ms, is_longer
from vesseltrack.functions.geo import compass_deg, haversine_m, leg_speed_kmh, signed_bearing_deg
from vesseltrack.operators.sessions import session_frame
from vesseltrack.operators.values import with_values
from vesseltrack.schemas import ANNOTATED_COLUMNS, CLEAN_COLUMNS


def _gt(c: Column, limit: float) -> Column:
    return ~F.isnan(c) & (c > F.lit(limit))


def _leg(a: Column, b: Column, radius: float) -> tuple[Column, Column]:
    """Distance and signed bearing of the leg from struct ``a`` to struct ``b``."""
    ends = a["lat"], a["lon"], b["lat"], b["lon"]
    return haversine_m(*ends, radius), signed_bearing_deg(*ends)


def annotate(reports: DataFrame, gap_ms: int = ANNOTATION_GAP_MS,
             th: Thresholds = Thresholds(), keep_internal: bool = False,
             keep: Sequence[str] = ()) -> DataFrame:
    """Annotated points: reports with ``_vbucket`` in, one row per report out with the columns
    of ``ANNOTATED_COLUMNS`` plus ``speed_delta_kmh`` and ``bearing_delta_deg``. ``keep`` names
    further columns, of the reports or of :func:`session_frame`, to carry along."""
    x = session_frame(reports, gap_ms, extra_back=2)
    me = F.struct("ts_ms", "lat", "lon")
    p1, p2 = F.col("_s_prev1"), F.col("_s_prev2")
    first = F.col("is_gap_end")
    leg, leg0 = _leg(p1, me, th.earth_radius_m), _leg(p2, p1, th.earth_radius_m)
    x = with_values(x, _d=leg[0], _b=leg[1], _d0=leg0[0], _b0=leg0[1])
    # The predecessor's own leg counts unless it opened its session (then it counts as 0, 0).
    x = with_values(x, _first0=is_longer(p2["ts_ms"], p1["ts_ms"], gap_ms),
                    _v=leg_speed_kmh(F.col("_d"), elapsed_ms(p1["ts_ms"], F.col("ts_ms"))),
                    _v0=leg_speed_kmh(F.col("_d0"), elapsed_ms(p2["ts_ms"], p1["ts_ms"])))
    prev_first, zero = F.col("_first0"), F.lit(0.0)
    x = with_values(x, prev_ts_ms=F.when(~first, p1["ts_ms"]),
                    distance_m=F.when(first, zero).otherwise(F.col("_d")),
                    speed_kmh=F.when(first, zero).otherwise(F.col("_v")),
                    bearing_deg=F.when(first, zero).otherwise(compass_deg(F.col("_b"))),
                    _speed0=F.when(prev_first, zero).otherwise(F.col("_v0")),
                    _bearing0=F.when(prev_first, zero).otherwise(compass_deg(F.col("_b0"))),
                    _second=~first & prev_first)
    speed, bearing = F.col("speed_kmh"), F.col("bearing_deg")
    dv = speed - F.col("_speed0")
    raw_db = bearing - F.col("_bearing0")
    if th.wrap_bearing:
        db_abs = F.least(F.abs(raw_db), F.lit(360.0) - F.abs(raw_db))
    else:
        db_abs = F.abs(raw_db)
    pause = ~F.isnan(speed) & (speed < F.lit(th.pause_kmh))
    change = _gt(F.abs(dv), th.speed_change_kmh)
    turn = _gt(db_abs, th.turn_deg)
    noisy = _gt(speed, th.noise_kmh) | _gt(db_abs, th.noise_turn_deg)
    if th.skip_first_delta:
        second = F.col("_second")
        change = ~second & change
        turn = ~second & turn
        noisy = F.when(second, _gt(speed, th.noise_kmh)).otherwise(noisy)
    x = (x.withColumn("is_pause", ~first & pause)
         .withColumn("is_speed_change", ~first & change)
         .withColumn("is_turn", ~first & turn)
         .withColumn("is_noisy", ~first & noisy)
         .withColumn("speed_delta_kmh", F.when(first, F.lit(0.0)).otherwise(dv))
         .withColumn("bearing_delta_deg", F.when(first, F.lit(0.0)).otherwise(raw_db)))
    cols = ANNOTATED_COLUMNS + ["speed_delta_kmh", "bearing_delta_deg"]
    if keep_internal and "_vbucket" in x.columns:
        cols = cols + ["_vbucket"]
    return x.select(*cols, *keep)


def drop_noise(annotated: DataFrame) -> DataFrame:
    """Clean points: noisy rows removed, nothing recomputed (a clean point keeps the values it
    got against a removed noisy predecessor)."""
    extra = [c for c in annotated.columns if c not in ANNOTATED_COLUMNS]
    return annotated.filter(~F.col("is_noisy")).select(*CLEAN_COLUMNS, *extra)
