"""Running totals over all rows of a table in one order, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vesseltrack.session import stored


def with_running_total(df: DataFrame, order: Sequence[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` (a whole number) over all rows up to and including each
    one along ``order``, which must tell all rows apart.

    Rows are cut into ranges of the order. Each range is summed on its own and raised by the
    total of the ranges before it, one number per range."""
    ranges = stored(df.withColumn("_value", value.cast("bigint")).repartitionByRange(*order)
                    .withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    raised = (ranges.groupBy("_range").agg(F.sum("_value").alias("_sum"))
              .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranges.withColumn("_within", F.sum("_value").over(within)).join(raised, "_range")
            .withColumn(out, F.col("_before") + F.col("_within")).drop("_value", "_range", "_before", "_within"))
