"""Per-vessel gap sessions and the time buckets that keep hot vessels parallel.

A vessel's reports are ordered by ``(ts_ms, part, seq)``. A session starts at the vessel's
first report and wherever the time since the previous report exceeds the gap; a step of
exactly the gap stays inside. ``is_gap_end`` marks a session's first report (the end of a
silence) and ``is_gap_start`` its last one when that is not also its first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.config import ANNOTATION_GAP_MS, Layout
from vesseltrack.functions.epoch import is_longer, to_timestamp
from vesseltrack.operators.neighbours import fill_forward, split_number, with_neighbours

VESSEL = "mmsi"
ORDER = ["ts_ms", "part", "seq"]
BUCKET = "_vbucket"
# Pieces each hot vessel is cut into per ``hot_key_rows`` of its reports.
PIECES_PER_HOT_SHARE = 4


@dataclass(frozen=True)
class BucketPlan:
    """How vessels are cut into time buckets: ``mode`` is ``"none"`` (no hot vessel),
    ``"hot"`` (``table`` lists the hot vessels with their slices) or ``"uniform"`` (too many
    hot vessels to broadcast, so every vessel gets fixed-width slices)."""

    mode: str
    table: DataFrame | None = None
    steps: int = 0  # of the binary search for a report's slice


def busy_vessels(ids: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """``mmsi, _n`` of the vessels that occur in more than ``layout.hot_key_rows`` rows."""
    return ids.groupBy(VESSEL).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > layout.hot_key_rows)


def plan_vessel_buckets(spark, reports: DataFrame, layout: Layout = Layout(),
                        time_col: str = "ts_ms") -> BucketPlan:
    """Find vessels with more than ``layout.hot_key_rows`` reports and slice their time range.

    Two bounded steps. First the reports are counted per vessel with partial aggregation, and at
    most ``max_hot_keys + 1`` hot ids reach the driver. Only when there are hot vessels is a
    second job run: the hot list is broadcast (its size is bounded by that limit) and each hot
    vessel is cut at time quantiles from a sketch, into slices of about a quarter of
    ``hot_key_rows`` reports each, wherever its reports lie in time. The number of slices of all
    vessels together is bounded by the number of reports over that size.
    """
    hot = busy_vessels(reports, layout).limit(layout.max_hot_keys + 1).collect()
    if not hot:
        return BucketPlan("none")
    if len(hot) > layout.max_hot_keys:
        return BucketPlan("uniform")
    hot_df = spark.createDataFrame([(r[VESSEL],) for r in hot], "mmsi string")
    pieces = F.ceil(F.lit(PIECES_PER_HOT_SHARE) * F.col("_n") / F.lit(layout.hot_key_rows)).cast("int")
    most = -(-PIECES_PER_HOT_SHARE * max(r["_n"] for r in hot) // layout.hot_key_rows)
    quantiles = F.percentile_approx(time_col, [k / most for k in range(1, most)], max(1000, 20 * most))
    cut = F.transform(F.sequence(F.lit(1), F.greatest(pieces - 1, F.lit(1))),
                      lambda k: F.element_at("_q", F.ceil(k * F.lit(most) / pieces).cast("int")))
    found = (reports.join(F.broadcast(hot_df), VESSEL)
             .groupBy(VESSEL).agg(F.count(F.lit(1)).alias("_n"), quantiles.alias("_q")).where(pieces > 1)
             .select(VESSEL, F.array_sort(F.array_distinct(cut)).alias("_cuts")).collect())
    if not found:
        return BucketPlan("none")
    # Filled up to one less than a power of two, for a binary search.
    steps = max(len(r["_cuts"]) for r in found).bit_length()
    rows = [(r[VESSEL], r["_cuts"] + [(1 << 63) - 1] * ((1 << steps) - 1 - len(r["_cuts"]))) for r in found]
    return BucketPlan("hot", spark.createDataFrame(rows, "mmsi string, _cuts array<bigint>"), steps)


def with_vessel_buckets(reports: DataFrame, plan: BucketPlan = BucketPlan("none"),
                        layout: Layout = Layout(), time_col: str = "ts_ms",
                        out: str = BUCKET) -> DataFrame:
    """Add ``_vbucket``: 0 for ordinary vessels, a time slice from 1 on for hot ones. Buckets never
    decrease along a vessel's time order. Without hot vessels no column is added, and the
    ordered operators window over the vessel alone."""
    if plan.mode == "none":
        return reports
    if plan.mode == "uniform":
        return reports.withColumn(
            out, split_number(F.floor(F.col(time_col) / F.lit(layout.fallback_bucket_ms))))
    x = reports.join(F.broadcast(plan.table), on=VESSEL, how="left")
    at = F.aggregate(F.array(*[F.lit(1 << k) for k in reversed(range(plan.steps))]), F.lit(0),
                     lambda at, step: F.when(F.element_at("_cuts", at + step) <= F.col(time_col), at + step).otherwise(at))
    return x.withColumn(out, F.when(F.col("_cuts").isNotNull(), at + 1).otherwise(F.lit(0)).cast("bigint")).drop("_cuts")


def bucket_of(reports: DataFrame, name: str = BUCKET) -> str | None:
    """The bucket column when vessels were split, else None."""
    return name if name in reports.columns else None


def session_frame(reports: DataFrame, gap_ms: int = ANNOTATION_GAP_MS,
                  extra_back: int = 2) -> DataFrame:
    """Reports (with ``_vbucket``) plus predecessor structs ``_s_prev1.._s_prev{extra_back}``
    and successor ``_s_next1``, ``session_start_ms``, ``session_start``, ``is_gap_end`` and
    ``is_gap_start``."""
    bucket = bucket_of(reports)
    x = with_neighbours(reports, [VESSEL], bucket, ORDER, ["ts_ms", "lat", "lon"],
                        back=extra_back, ahead=1, prefix="_s")
    ts = F.col("ts_ms")
    prev_ts, next_ts = F.col("_s_prev1")["ts_ms"], F.col("_s_next1")["ts_ms"]
    is_first = is_longer(prev_ts, ts, gap_ms)
    is_last = is_longer(ts, next_ts, gap_ms)
    x = (x.withColumn("is_gap_end", is_first)
         .withColumn("is_gap_start", is_last & ~is_first))
    x = fill_forward(x, [VESSEL], bucket, ORDER, F.when(F.col("is_gap_end"), ts),
                     "session_start_ms")
    return x.withColumn("session_start", to_timestamp(F.col("session_start_ms")))


def session_points(reports: DataFrame, gap_ms: int = ANNOTATION_GAP_MS) -> DataFrame:
    """``part, seq, mmsi, ts_ms, session_start, is_gap_end, is_gap_start`` per report."""
    x = session_frame(reports, gap_ms, extra_back=1)
    return x.select("part", "seq", VESSEL, "ts_ms", "session_start", "is_gap_end",
                    "is_gap_start")
