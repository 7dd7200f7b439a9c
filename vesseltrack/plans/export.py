"""Exports of clean annotated points as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vesseltrack.functions.render import rendered_event
from vesseltrack.plans.common import clean_feed
from vesseltrack.sinks.writers import write_rolling_text


def export_rendered_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean annotated point as its one-line text rendering: ``part, seq, text``."""
    return clean_feed(spark, base_dir).select("part", "seq", rendered_event().alias("text"))


def write_rendered_events(spark: SparkSession, base_dir: str, out_dir: str, every_minutes: int = 24 * 60,
                          max_bytes: int = 1 << 30) -> None:
    """Write the rendered points to a new folder of UTF-8 text files that roll by event time and size."""
    events = clean_feed(spark, base_dir).select("part", "seq", "ts", "ts_ms", rendered_event().alias("text"))
    write_rolling_text(events, out_dir, ["ts_ms", "part", "seq"], every_minutes=every_minutes, max_bytes=max_bytes)
