"""Trajectory plans over the position feed: sessions, legs, flags, clean points and the
per-point, per-session, per-vessel and per-day views built on them.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds ``ais_feed.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesseltrack.config import ALERT_GAP_MS, ANNOTATION_GAP_MS, MINUTE_MS, Layout, Thresholds
from vesseltrack.functions.epoch import elapsed_ms, to_timestamp
from vesseltrack.operators import encounters, maps, places
from vesseltrack.operators import patterns as P
from vesseltrack.operators import summaries as S
from vesseltrack.operators.feed_checks import valid_positions
from vesseltrack.operators.sessions import session_frame
from vesseltrack.plans.common import annotated_feed, clean_feed, feed_reports
from vesseltrack.schemas import LEG_COLUMNS, SESSION_COLUMNS
from vesseltrack.session import stored
from vesseltrack.sources.tables import read_feed


def session_points(spark: SparkSession, base_dir: str, gap_ms: int = ANNOTATION_GAP_MS,
                   layout: Layout = Layout()) -> DataFrame:
    """Each report's session start and gap edges."""
    reports = feed_reports(spark, read_feed(spark, base_dir), layout)
    return session_frame(reports, gap_ms, extra_back=1).select(*SESSION_COLUMNS)


def track_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance, speed and bearing from each report's predecessor in its session."""
    return annotated_feed(spark, base_dir).select(*LEG_COLUMNS)


def annotated_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report with session, legs and all flags, noise not removed."""
    return annotated_feed(spark, base_dir).drop("speed_delta_kmh", "bearing_delta_deg")


def annotate_trajectories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean annotated trajectories, 135-minute sessions, noise removed."""
    return clean_feed(spark, base_dir)


def alert_clean_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean annotated points with the 2-minute gap of the stop-alert job."""
    return clean_feed(spark, base_dir, gap_ms=ALERT_GAP_MS)


def _flags_variant(spark: SparkSession, base_dir: str, th: Thresholds) -> DataFrame:
    return (annotated_feed(spark, base_dir, th=th)
            .select("part", "seq", "mmsi", "ts_ms", "is_pause", "is_speed_change", "is_turn",
                    "is_noisy"))


def movement_flags_wrapped_bearing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movement flags with bearing changes measured the short way round."""
    return _flags_variant(spark, base_dir, Thresholds(wrap_bearing=True))


def movement_flags_skip_first_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movement flags that skip the comparison with a session's made-up first velocity."""
    return _flags_variant(spark, base_dir, Thresholds(skip_first_delta=True))


def noisy_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points judged to be noise, with their bearing change."""
    return (annotated_feed(spark, base_dir).filter("is_noisy")
            .select("part", "seq", "mmsi", "ts", "lat", "lon", "speed_kmh", "bearing_deg",
                    "bearing_delta_deg"))


def pause_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return (clean_feed(spark, base_dir).filter("is_pause")
            .select("part", "seq", "mmsi", "ts", "lat", "lon", "speed_kmh"))


def speed_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return (clean_feed(spark, base_dir, keep_extra=True).filter("is_speed_change")
            .select("part", "seq", "mmsi", "ts", "lat", "lon", "speed_kmh", "speed_delta_kmh"))


def turn_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return (clean_feed(spark, base_dir, keep_extra=True).filter("is_turn")
            .select("part", "seq", "mmsi", "ts", "lat", "lon", "bearing_deg",
                    "bearing_delta_deg"))


def critical_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trajectory synopsis: clean points that carry at least one event flag."""
    return S.critical_points(clean_feed(spark, base_dir))


def session_report_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-loss check: reports per session (noisy ones included)."""
    return S.session_report_counts(session_points(spark, base_dir))


def session_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.session_summaries(clean_feed(spark, base_dir))


def session_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.session_tracks(clean_feed(spark, base_dir, keep_extra=True))


def daily_vessel_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.daily_vessel_distance(clean_feed(spark, base_dir))


def vessel_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.vessel_event_counts(annotated_feed(spark, base_dir))


def communication_gaps(spark: SparkSession, base_dir: str, gap_ms: int = ANNOTATION_GAP_MS,
                       layout: Layout = Layout()) -> DataFrame:
    """Reporting silences longer than the gap, one row per silence."""
    reports = feed_reports(spark, read_feed(spark, base_dir), layout)
    x = session_frame(reports, gap_ms, extra_back=1)
    prev = F.col("_s_prev1")["ts_ms"]
    return (x.filter(F.col("is_gap_end") & prev.isNotNull())
            .select("mmsi",
                    to_timestamp(prev).alias("silence_start"),
                    F.col("ts").alias("silence_end"),
                    (F.coalesce(elapsed_ms(prev, F.col("ts_ms")).cast("double"), F.col("ts_ms").cast("double") - prev)
                     / F.lit(1000.0)).alias("silence_s")))


def speed_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.speed_quantiles_approx(clean_feed(spark, base_dir))



def long_term_stop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop alerts: gap end, pause, gap start of one vessel within 20 s (2-minute sessions)."""
    return P.long_term_stops(clean_feed(spark, base_dir, gap_ms=ALERT_GAP_MS, keep_extra=True))


def long_term_stop_alerts_as_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stop pattern as evaluated unkeyed over session close times."""
    annotated = annotated_feed(spark, base_dir, gap_ms=ALERT_GAP_MS, keep_internal=True)
    return P.long_term_stops_as_run(stored(P.session_close_table(annotated, ALERT_GAP_MS), "sessions"))


def reappearances(spark: SparkSession, base_dir: str) -> DataFrame:
    """First clean point of every 2-minute session."""
    return P.reappearances(clean_feed(spark, base_dir, gap_ms=ALERT_GAP_MS))


def pause_onsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """A non-pause clean point directly followed by a pause (2-minute sessions)."""
    return P.pause_onsets(clean_feed(spark, base_dir, gap_ms=ALERT_GAP_MS, keep_extra=True))


def pause_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maximal runs of paused clean points per 135-minute session."""
    return P.pause_episodes(clean_feed(spark, base_dir, keep_extra=True))


def positions_every_10_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vessel's track on one common clock: interpolated positions each 10 minutes."""
    return maps.positions_at_instants(valid_positions(clean_feed(spark, base_dir, keep_extra=True)), 10 * MINUTE_MS)


def daily_traffic_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean points, vessels and pauses per day and quarter-degree cell."""
    return maps.traffic_map(valid_positions(clean_feed(spark, base_dir)), 0.25)


def synopsis_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vessel: how well its critical points alone redraw its track."""
    return S.synopsis_error(valid_positions(clean_feed(spark, base_dir, keep_extra=True)))


def stop_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ports and anchorages in use: stops of all vessels, grouped where they lie within 200 m."""
    return places.stop_areas(places.with_areas(stored(pause_episodes(spark, base_dir), "stops")))


def voyages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voyages of every vessel from one stop area to the next, with the distance sailed."""
    return places.voyages(stored(P.stops_with_distances(clean_feed(spark, base_dir, keep_extra=True)), "stops"))


def vessel_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of vessels that came within 5 nautical miles at about the same time, per day."""
    return encounters.vessel_encounters(valid_positions(clean_feed(spark, base_dir)))
