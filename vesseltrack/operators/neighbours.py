"""Ordered-neighbour primitives that stay parallel when one key holds a large share of rows.

``lag``/``lead`` over ``Window.partitionBy(key)`` puts every row of a key in one task. Here rows
are windowed over ``(key, bucket)`` where ``bucket`` is any integer that never decreases along
the order within a key (an offset range, a time slice). Rows near a bucket edge take their
missing neighbours from a per-bucket summary holding only the first and last few rows of each
bucket, so the extra data is tiny and bounded by ``back + ahead`` rows per bucket.

Bucket 0 is for keys that are not split: their rows have all neighbours at hand. Summaries read
the rows of the other buckets only. That reading repeats the steps that made these rows, so
operators in a row should start from a stored table.

The big side is shuffled once, on ``(key, bucket)``; the summary is joined back on the same
keys, so the big side keeps its partitioning and sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN, _CNT, _ROW = "_nb_rn", "_nb_cnt", "_nb_row"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def split_number(n: Column) -> Column:
    """Bucket numbers that leave out 0, in the order of the whole numbers ``n``."""
    return F.when(n < 0, n).otherwise(n + 1).cast("bigint")


def _there(name: str, j: int) -> Column:
    """How many of the neighbours ``{name}1`` to ``{name}{j - 1}`` a row has."""
    return sum((F.col(f"{name}{i}").isNotNull().cast("int") for i in range(1, j)), F.lit(0))


def _outermost(df: DataFrame, group: Sequence[str], by: str) -> DataFrame:
    """Rows with the smallest or largest ``by`` of their group, and those without one.

    Spark keeps the extremes of a number in place but sorts all rows to keep a whole first or last
    row, so the numbers come first and few rows are left for that."""
    ends = df.groupBy(*group).agg(F.min(by).alias("_lo"), F.max(by).alias("_hi"))
    inside = (F.col(by) > F.col("_lo")) & (F.col(by) < F.col("_hi"))
    return df.join(F.broadcast(ends), on=list(group)).where(~F.coalesce(inside, F.lit(False))).select(*df.columns)


def with_neighbours(df: DataFrame, keys: Sequence[str], bucket: str | None,
                    order: Sequence[str], cols: Sequence[str], back: int = 1, ahead: int = 0,
                    prefix: str = "nb", wide: bool = False) -> DataFrame:
    """Add struct columns ``{prefix}_prev{j}`` (j = 1..back) and ``{prefix}_next{j}``
    (j = 1..ahead) holding ``cols`` of the j-th row before / after each row along ``order``
    within ``keys``. Missing neighbours are NULL.

    ``bucket=None`` means no key needs splitting: plain ``lag``/``lead`` over ``keys``. ``wide``
    says that buckets hold very many rows, so a table with a few numbers for each can be broadcast."""
    keys = list(keys)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*_cols(order))
        row = F.struct(*[F.col(c) for c in cols])
        return df.select("*", *[F.lag(row, j).over(w).alias(f"{prefix}_prev{j}")
                                for j in range(1, back + 1)],
                         *[F.lead(row, j).over(w).alias(f"{prefix}_next{j}")
                           for j in range(1, ahead + 1)])
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    rn, cnt, row = F.col(_RN), F.col(_CNT), F.struct(*[F.col(c) for c in cols])

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.row_number().over(w).alias(_RN),
                           F.count(F.lit(1)).over(Window.partitionBy(*keys, bucket)).cast("int").alias(_CNT))

    x = df.select("*", *[F.lag(row, j).over(w).alias(f"_nb_lag{j}") for j in range(1, back + 1)],
                  *[F.lead(row, j).over(w).alias(f"_nb_lead{j}") for j in range(1, ahead + 1)])
    split = df.where(F.col(bucket) != 0)
    if max(back, ahead) <= 1:  # the ends alone need no order of all rows
        if wide:
            split = _outermost(split, [*keys, bucket], order[0])
        at = F.struct(*_cols(order))
        edges = split.groupBy(*keys, bucket).agg(F.min_by(row, at).alias("_first"), F.max_by(row, at).alias("_last"))
        head, tail = F.array("_first"), F.array("_last")
    else:
        edges = (numbered(split).where((rn <= ahead) | (rn > cnt - back)).groupBy(*keys, bucket)
                 .agg(F.array_sort(F.collect_list(F.struct(rn, row.alias(_ROW)))).alias("_nb_edge"),
                      F.max(cnt).alias("_nb_bcnt")))
        head = F.transform(F.filter("_nb_edge", lambda e: e[_RN] <= ahead), lambda e: e[_ROW])
        tail = F.transform(F.filter("_nb_edge", lambda e: e[_RN] > F.col("_nb_bcnt") - back), lambda e: e[_ROW])
    summary = edges.select(*keys, bucket, head.alias("_nb_head"), tail.alias("_nb_tail"))
    ws = Window.partitionBy(*keys).orderBy(bucket)
    empty = F.slice(F.col("_nb_tail"), 1, 0)
    carried = []
    if back:
        before = F.concat(*[F.coalesce(F.lag("_nb_tail", j).over(ws), empty)
                            for j in range(back, 0, -1)])
        carried.append(F.slice(before, F.greatest(F.size(before) - back + 1, F.lit(1)), back)
                       .alias("_nb_before"))
    if ahead:
        after = F.concat(*[F.coalesce(F.lead("_nb_head", j).over(ws), empty)
                           for j in range(1, ahead + 1)])
        carried.append(F.slice(after, 1, ahead).alias("_nb_after"))
    if not carried:
        return x
    summary = summary.select(*keys, bucket, *carried)

    y = x.join(summary, on=[*keys, bucket], how="left")
    out = []
    # A neighbour missing in the bucket is as far into the summary as the bucket lacks rows.
    for j in range(1, back + 1):
        out.append(F.coalesce(F.col(f"_nb_lag{j}"), F.try_element_at("_nb_before", _there("_nb_lag", j) - j))
                   .alias(f"{prefix}_prev{j}"))
    for j in range(1, ahead + 1):
        out.append(F.coalesce(F.col(f"_nb_lead{j}"), F.try_element_at("_nb_after", F.lit(j) - _there("_nb_lead", j)))
                   .alias(f"{prefix}_next{j}"))
    temp = ["_nb_before", "_nb_after",
            *[f"_nb_lag{j}" for j in range(1, back + 1)],
            *[f"_nb_lead{j}" for j in range(1, ahead + 1)]]
    return y.select("*", *out).drop(*[c for c in temp if c in y.columns])


def fill_forward(df: DataFrame, keys: Sequence[str], bucket: str | None,
                 order: Sequence[str], value: Column, out: str, backward: bool = False) -> DataFrame:
    """Add column ``out``: the last non-NULL ``value`` at or before each row along ``order``
    within ``keys`` (NULL before the first one). Carried across buckets by a summary holding
    one value per bucket; ``bucket=None`` windows over ``keys`` alone. With ``backward`` it is the
    first one at or after each row; rows stay where they are and are only sorted the other way."""
    keys = list(keys)

    def along(cols: Sequence[str | Column]) -> list[Column]:
        return [c.desc() if backward else c.asc() for c in _cols(cols)]

    if bucket is None:
        w = (Window.partitionBy(*keys).orderBy(*along(order))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    w = (Window.partitionBy(*keys, bucket).orderBy(*along(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nearest_edge = F.min_by if backward else F.max_by
    x = df.withColumn("_ff_in", F.last(value, ignorenulls=True).over(w))
    per_bucket = (df.where(F.col(bucket) != 0).groupBy(*keys, bucket)
                  .agg(nearest_edge(value, F.when(value.isNotNull(), F.struct(*_cols(order)))).alias("_ff_last")))
    ws = (Window.partitionBy(*keys).orderBy(*along([bucket]))
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, bucket,
                              F.last("_ff_last", ignorenulls=True).over(ws).alias("_ff_carry"))
    y = x.join(carry, on=[*keys, bucket], how="left")
    return (y.withColumn(out, F.coalesce(F.col("_ff_in"), F.col("_ff_carry")))
            .drop("_ff_in", "_ff_carry"))


def running_max_before(df: DataFrame, keys: Sequence[str], bucket: str | None,
                       order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add column ``out``: the largest ``value`` over the rows strictly before each row along
    ``order`` within ``keys`` (NULL for the first row). Earlier buckets contribute one maximum
    each through a per-bucket summary; ``bucket=None`` windows over ``keys`` alone."""
    keys = list(keys)
    if bucket is None:
        w = (Window.partitionBy(*keys).orderBy(*_cols(order))
             .rowsBetween(Window.unboundedPreceding, -1))
        return df.withColumn(out, F.max(value).over(w))
    w = (Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, -1))
    x = df.withColumn("_rm_in", F.max(value).over(w))
    per_bucket = df.where(F.col(bucket) != 0).groupBy(*keys, bucket).agg(F.max(value).alias("_rm_b"))
    ws = (Window.partitionBy(*keys).orderBy(bucket)
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, bucket, F.max("_rm_b").over(ws).alias("_rm_carry"))
    y = x.join(carry, on=[*keys, bucket], how="left")
    return (y.withColumn(out, F.greatest(F.col("_rm_in"), F.col("_rm_carry")))
            .drop("_rm_in", "_rm_carry"))
