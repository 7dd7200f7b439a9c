"""vesseltrack: vessel position (AIS) analytics on Spark DataFrames and Structured Streaming.

Raw position lines from a topic or from landed text files are cleaned (adjacent repeats
dropped, lines parsed, epochs normalised), split into per-vessel gap sessions and annotated
with leg distance, speed and bearing plus pause, speed-change, turn, gap and noise flags.
Sequence patterns such as long-term stops are detected on the clean points.

Every operator is a ``DataFrame -> DataFrame`` function built from native Spark columns,
so the same code runs in batch jobs and inside streaming micro-batches.
"""

from vesseltrack.config import Thresholds, Layout

__all__ = ["Thresholds", "Layout"]
