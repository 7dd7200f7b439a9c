"""Drop a raw record whose line equals the line of the record just before it in its partition.

Runs on raw text before parsing, so case, spaces and carriage returns count. Only the nearest
earlier offset of the same partition is compared (holes in the offsets do not matter), records
of different partitions never are, and a NULL line equals nothing. ``A A B A`` gives ``A B A``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesseltrack.config import Layout
from vesseltrack.operators.neighbours import split_number, with_neighbours

# Ranges of this many offsets are few enough to broadcast a row for each.
WIDE = 100_000


def mark_repeats(feed: DataFrame, partition_col: str = "part", offset_col: str = "seq",
                 line_col: str = "line", layout: Layout = Layout(),
                 out: str = "is_repeat", check_split: bool = True) -> DataFrame:
    """Add boolean ``out``: the record repeats the previous record's line in its partition.

    Offsets are cut into ranges of ``layout.seq_bucket`` so one busy partition is still spread
    over many tasks. A small aggregate first checks whether any partition spans more than one
    range; when none does, a plain window per partition is enough. ``check_split=False`` (for
    streaming micro-batches, where no extra job may run) always uses the ranges.
    """
    bucket = "_rep_bucket"
    x = feed.withColumn(bucket, split_number(F.floor(F.col(offset_col) / F.lit(layout.seq_bucket))))
    split = spans_buckets(x, partition_col, bucket) if check_split else True
    x = with_neighbours(x, [partition_col], bucket if split else None, [offset_col],
                        [line_col], back=1, prefix="_rep", wide=layout.seq_bucket >= WIDE)
    prev_line: Column = F.col("_rep_prev1")[line_col]
    return (x.withColumn(out, F.coalesce(F.col(line_col) == prev_line, F.lit(False)))
            .drop(bucket, "_rep_prev1"))


def spans_buckets(df: DataFrame, partition_col: str, bucket: str) -> bool:
    """True when some partition has rows in two or more offset ranges (one bounded row back)."""
    multi = (df.groupBy(partition_col).agg(F.min(bucket).alias("_lo"), F.max(bucket).alias("_hi"))
             .filter(F.col("_lo") != F.col("_hi")))
    return len(multi.limit(1).collect()) > 0


def drop_consecutive_repeats(feed: DataFrame, partition_col: str = "part",
                             offset_col: str = "seq", line_col: str = "line",
                             layout: Layout = Layout()) -> DataFrame:
    """Kept records, unchanged: every record whose line differs from its predecessor's."""
    cols = feed.columns
    marked = mark_repeats(feed, partition_col, offset_col, line_col, layout)
    return marked.filter(~F.col("is_repeat")).select(*cols)
