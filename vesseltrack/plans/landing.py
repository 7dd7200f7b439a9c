"""Plans over landed text files: numbered lines, quarantine, clean trajectories, duplicate
deliveries and topic messages.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds ``landing_files.parquet``.
For trajectories each file plays the role of a topic partition and its line number that of
the offset, so the feed operators run unchanged on renamed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesseltrack.config import ANNOTATION_GAP_MS, Layout, Thresholds
from vesseltrack.operators import landed as L
from vesseltrack.operators.movement import annotate, drop_noise
from vesseltrack.operators.parse import parse_reports, rejected_lines
from vesseltrack.operators.repeats import drop_consecutive_repeats
from vesseltrack.operators.totals import with_running_total
from vesseltrack.plans.common import feed_reports
from vesseltrack.schemas import CLEAN_COLUMNS
from vesseltrack.sources.tables import read_landing_files


def _as_feed(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("path").alias("part"), F.col("line_no").alias("seq"), "line")


def _from_feed(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("part", "path").withColumnRenamed("seq", "line_no")


def read_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file split into numbered lines."""
    return L.landed_lines(read_landing_files(spark, base_dir))


def rejected_file_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines (after dropping a line equal to the one before it in its file) that do not parse."""
    kept = drop_consecutive_repeats(_as_feed(read_landed_files(spark, base_dir)))
    return _from_feed(rejected_lines(kept))


def annotate_landed_files(spark: SparkSession, base_dir: str, gap_ms: int = ANNOTATION_GAP_MS,
                          th: Thresholds = Thresholds(), layout: Layout = Layout()) -> DataFrame:
    """Clean annotated points from landed files; ``path, line_no`` identify each point."""
    feed = _as_feed(read_landed_files(spark, base_dir))
    reports = feed_reports(spark, feed, layout)
    clean = drop_noise(annotate(reports, gap_ms, th))
    return _from_feed(clean.select(*CLEAN_COLUMNS))


def duplicate_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files delivered again with identical content, with the first delivery's path."""
    return L.duplicate_files(read_landing_files(spark, base_dir))


def publish_files_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages (key = vessel id, value = line) for every line of every landed file."""
    return L.topic_messages(read_landed_files(spark, base_dir))


def replay_files_in_time_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of all landed files that parse as reports, numbered in event-time order (then by
    path and line): ``position, path, line_no, ts_ms, line``, ready to replay into the topic."""
    lines = parse_reports(read_landed_files(spark, base_dir), keep=("path", "line_no", "line"))
    timed = lines.select("path", "line_no", "ts_ms", "line")
    return (with_running_total(timed, ["ts_ms", "path", "line_no"], F.lit(1), "position")
            .select("position", "path", "line_no", "ts_ms", "line"))
