"""Parameters shared by the operators: movement thresholds and physical layout knobs."""

from __future__ import annotations

from dataclasses import dataclass

KNOT_KMH = 1.852
MINUTE_MS = 60_000

# Session gaps: long gap for trajectory annotation, short gap for the stop-alert job.
ANNOTATION_GAP_MS = 135 * MINUTE_MS
ALERT_GAP_MS = 2 * MINUTE_MS
# How far a report may lag behind the latest arrival before a stream publishes what follows it.
LATENESS_MS = 6 * 60 * MINUTE_MS
# Time limit of the long-term-stop pattern.
STOP_WITHIN_MS = 20_000

ALERT_TEXT = "LongTermStop Event"
MONITOR_PREFIX = "Stream Value: "


@dataclass(frozen=True)
class Thresholds:
    """Movement rules. Comparisons are strict; speeds are km/h, angles degrees."""

    pause_kmh: float = 1.0 * KNOT_KMH  # below one knot is a pause
    speed_change_kmh: float = 0.25 * KNOT_KMH  # a quarter knot change
    turn_deg: float = 15.0
    noise_kmh: float = 30.0 * KNOT_KMH
    noise_turn_deg: float = 60.0
    earth_radius_m: float = 6_367_000.0
    # Opt-in corrections of the classic rules.
    wrap_bearing: bool = False  # measure bearing changes the short way round
    skip_first_delta: bool = False  # do not compare a session's 2nd report with a made-up zero


@dataclass(frozen=True)
class Layout:
    """How ordered work is spread over tasks.

    Ordered operators (previous line of a partition, previous report of a vessel) window over
    ``(key, bucket)`` instead of ``key`` alone, so a hot key is split across many tasks; rows at
    bucket edges get their neighbours from a small per-bucket summary.

    seq_bucket: offsets per bucket for partition-ordered work.
    hot_key_rows: a vessel with more reports than this is split into time buckets.
    max_hot_keys: largest number of hot vessels whose bucket widths are broadcast; beyond it
        every vessel gets the uniform ``fallback_bucket_ms`` buckets.
    fallback_bucket_ms: time-bucket width used when the hot-key list is too large to broadcast.
    """

    seq_bucket: int = 1_000_000
    hot_key_rows: int = 2_000_000
    max_hot_keys: int = 100_000
    fallback_bucket_ms: int = 3_600_000
