"""Plans over the raw position feed: repeats, parsing, quarantine and feed audits.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds ``ais_feed.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesseltrack.config import Layout
from vesseltrack.functions.epoch import elapsed_ms
from vesseltrack.functions.timeutil import whole_millis
from vesseltrack.operators import feed_checks as C
from vesseltrack.operators.neighbours import running_max_before
from vesseltrack.operators.parse import parse_lines, parse_reports as parse_op, rejected_lines as rejects_op
from vesseltrack.operators.repeats import drop_consecutive_repeats as drop_op, mark_repeats
from vesseltrack.operators.sessions import (bucket_of, plan_vessel_buckets,
                                           with_vessel_buckets)
from vesseltrack.plans.common import kept_reports
from vesseltrack.sources.tables import read_feed

WITH_ARRIVAL = ("part", "seq", "arrival_ts")


def drop_consecutive_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records kept after dropping lines equal to the previous line of their partition."""
    return drop_op(read_feed(spark, base_dir))


def parse_reports(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Every parseable record as a typed report (repeats not dropped). With ``strict`` the job
    stops at a record that does not parse."""
    return parse_op(read_feed(spark, base_dir), strict=strict)


def rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of records that do not parse, with a reason."""
    return rejects_op(read_feed(spark, base_dir))


def parse_reports_explicit_unit(spark: SparkSession, base_dir: str,
                                unit: str = "seconds") -> DataFrame:
    """Reports with a declared epoch unit, fractions of a second kept."""
    return parse_op(read_feed(spark, base_dir), unit=unit)


def dedupe_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct parsed report, with its first-arrived copy and copy count."""
    return C.dedupe_reports(parse_op(read_feed(spark, base_dir), keep=WITH_ARRIVAL))


def invalid_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.invalid_positions(parse_op(read_feed(spark, base_dir)))


def foreign_sensor_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.foreign_sensor_lines(read_feed(spark, base_dir))


def feed_quality_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    marked = mark_repeats(read_feed(spark, base_dir))
    return C.feed_quality(parse_lines(marked))


def feed_volume_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.feed_volume_per_minute(read_feed(spark, base_dir))


def arrival_lag_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.arrival_lag_by_hour(parse_op(read_feed(spark, base_dir), keep=WITH_ARRIVAL))


def epoch_unit_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.epoch_unit_audit(parse_lines(read_feed(spark, base_dir)))


def hourly_active_vessels(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.hourly_active_vessels(kept_reports(read_feed(spark, base_dir)))


def hourly_active_vessels_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog++ distinct vessels per hour (1 % relative standard deviation)."""
    return C.hourly_active_vessels(kept_reports(read_feed(spark, base_dir)),
                                   approx_rsd=0.01)


def top_reporting_vessels(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.top_reporting_vessels(kept_reports(read_feed(spark, base_dir)))


def last_known_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    reports = kept_reports(read_feed(spark, base_dir), keep=WITH_ARRIVAL)
    return C.last_known_positions(reports)


def out_of_order_reports(spark: SparkSession, base_dir: str,
                         layout: Layout = Layout()) -> DataFrame:
    """Reports that arrived after a later-timed report of the same vessel, with how late.

    Arrival order runs over ``(arrival_ts, part, seq)``; a running maximum of earlier event
    times per vessel is computed over arrival-time buckets so a busy id stays parallel.
    """
    reports = parse_op(read_feed(spark, base_dir), keep=WITH_ARRIVAL)
    reports = reports.withColumn("_arr_ms", whole_millis(F.col("arrival_ts")))
    plan = plan_vessel_buckets(spark, reports, layout, time_col="_arr_ms")
    bucketed = with_vessel_buckets(reports, plan, layout, time_col="_arr_ms", out="_abucket")
    x = running_max_before(bucketed, ["mmsi"], bucket_of(bucketed, "_abucket"),
                           ["arrival_ts", "part", "seq"], "ts_ms", "_max_before")
    return (x.filter(F.col("_max_before") > F.col("ts_ms"))
            .select("part", "seq", "mmsi", "ts_ms", "arrival_ts",
                    elapsed_ms(F.col("ts_ms"), F.col("_max_before")).alias("lateness_ms")))
