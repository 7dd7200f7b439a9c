"""Shared steps of the feed plans: repeats dropped, lines parsed, vessels bucketed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesseltrack.config import ANNOTATION_GAP_MS, Layout, Thresholds
from vesseltrack.functions.text import comma_fields, field, trim_control
from vesseltrack.operators.movement import annotate, drop_noise
from vesseltrack.operators.parse import parse_reports
from vesseltrack.operators.repeats import drop_consecutive_repeats
from vesseltrack.operators.sessions import busy_vessels, plan_vessel_buckets, with_vessel_buckets
from vesseltrack.session import stored
from vesseltrack.sources.tables import read_feed


def kept_reports(feed: DataFrame, layout: Layout = Layout(),
                 keep: tuple[str, ...] = ("part", "seq")) -> DataFrame:
    """Reports of a raw feed after adjacent repeats are dropped, for jobs that only aggregate."""
    return parse_reports(drop_consecutive_repeats(feed, layout=layout), keep=keep)


def feed_reports(spark: SparkSession, feed: DataFrame, layout: Layout = Layout(),
                 keep: tuple[str, ...] = ("part", "seq")) -> DataFrame:
    """Reports of a raw feed after adjacent repeats are dropped, with vessel buckets.

    The hot-vessel pre-pass counts the raw id field of every record (no parsing, no repeat
    step: a scan and a partial aggregate); those counts bound the real ones from above. Only if
    some vessel may be hot are reports stored, as several steps then read them: the feed is read
    and parsed once, however many ordered steps follow.
    """
    ids = feed.select(trim_control(field(comma_fields(F.col("line")), 2)).alias("mmsi"))
    reports = kept_reports(feed, layout, keep)
    if busy_vessels(ids, layout).isEmpty():
        return reports
    reports = stored(reports, "reports")
    return with_vessel_buckets(reports, plan_vessel_buckets(spark, reports, layout), layout)


def annotated_feed(spark: SparkSession, base_dir: str, gap_ms: int = ANNOTATION_GAP_MS,
                   th: Thresholds = Thresholds(), layout: Layout = Layout(),
                   keep_internal: bool = False) -> DataFrame:
    """Every feed report with session, leg values and flags (noise not yet removed)."""
    reports = feed_reports(spark, read_feed(spark, base_dir), layout)
    return annotate(reports, gap_ms, th, keep_internal=keep_internal)


def clean_feed(spark: SparkSession, base_dir: str, gap_ms: int = ANNOTATION_GAP_MS,
               th: Thresholds = Thresholds(), layout: Layout = Layout(),
               keep_extra: bool = False) -> DataFrame:
    """Clean annotated points: noisy reports removed afterwards, nothing recomputed.

    With ``keep_extra`` the deltas and the vessel bucket stay for follow-up operators."""
    pts = drop_noise(annotated_feed(spark, base_dir, gap_ms, th, layout, keep_internal=True))
    if keep_extra:
        return pts
    return pts.drop("speed_delta_kmh", "bearing_delta_deg", "_vbucket")
