"""Columns that are worked out once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_values(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose values later columns and filters read but never work out again.

    After ``withColumn`` the optimizer copies an expression to every place that uses it. That is
    right for cheap ones, but steps that build on each other then repeat the first of them many
    times per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
