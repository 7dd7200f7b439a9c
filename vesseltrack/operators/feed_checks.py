"""Feed health and audit views over raw or parsed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vesseltrack.functions import epoch as E
from vesseltrack.functions.text import (comma_fields, drop_one_trailing_cr, field,
                                        is_decimal_text, trim_control, utf8_length)
from vesseltrack.functions.timeutil import utc_hour, utc_minute, whole_millis

# A sensor record: int, int, decimal, decimal, decimal, int; no spaces.
_INT = r"-?[0-9]+"
_DEC = r"-?([0-9]+[.]?[0-9]*|[.][0-9]+)"
SENSOR_LINE_PATTERN = "^" + ",".join([_INT, _INT, _DEC, _DEC, _DEC, _INT]) + r"\z"


def _n(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def foreign_sensor_lines(feed: DataFrame) -> DataFrame:
    """Six-field sensor records that reached the position topic: ``part, seq, line``."""
    body = drop_one_trailing_cr(F.col("line"))
    return (feed.filter(F.col("line").isNotNull() & body.rlike(SENSOR_LINE_PATTERN))
            .select("part", "seq", "line"))


def invalid_positions(reports: DataFrame) -> DataFrame:
    """Parsed reports outside lat [-90, 90] or lon [-180, 180] (not-available 91 / 181 too)."""
    lat, lon = F.col("lat"), F.col("lon")
    bad = (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    return reports.filter(bad).select("part", "seq", "mmsi", "ts_ms", "lat", "lon")


def valid_positions(reports: DataFrame) -> DataFrame:
    return reports.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct parsed ``(mmsi, ts_ms, lat, lon)`` with the first-arrived copy."""
    first = F.min_by(F.struct("part", "seq"), F.struct("arrival_ts", "part", "seq"))
    return (reports.groupBy("mmsi", "ts_ms", "lat", "lon")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("n_copies"))
            .select("mmsi", "ts_ms", "lat", "lon", F.col("_first")["part"].alias("part"),
                    F.col("_first")["seq"].alias("seq"), "n_copies"))


def last_known_positions(reports: DataFrame) -> DataFrame:
    """Latest valid position per vessel by event time; ties go to the later arrival."""
    latest = F.max_by(F.struct("ts", "lat", "lon", "part", "seq"),
                      F.struct("ts_ms", "arrival_ts", "part", "seq"))
    return (valid_positions(reports).groupBy("mmsi").agg(latest.alias("_p"))
            .select("mmsi", *[F.col("_p")[c].alias(c) for c in ("ts", "lat", "lon", "part", "seq")]))


def top_reporting_vessels(reports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with most reports, ties by id; ``rank`` 1..k. A distributed top-k."""
    counts = reports.groupBy("mmsi").agg(F.count(F.lit(1)).alias("n_reports"))
    top = counts.orderBy(F.desc("n_reports"), F.asc("mmsi")).limit(k)
    w = Window.orderBy(F.desc("n_reports"), F.asc("mmsi"))
    return top.select(F.row_number().over(w).alias("rank"), "mmsi", "n_reports")


def hourly_active_vessels(reports: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Reports and distinct vessels per UTC hour of event time; approximate distinct counts
    (HyperLogLog++) when ``approx_rsd`` is given."""
    distinct = (F.approx_count_distinct("mmsi", approx_rsd) if approx_rsd
                else F.countDistinct("mmsi"))
    return (reports.groupBy(utc_hour(F.col("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_reports"), distinct.alias("n_vessels")))


def feed_volume_per_minute(feed: DataFrame) -> DataFrame:
    """Records, NULL values and UTF-8 bytes per partition per arrival minute."""
    line = F.col("line")
    return (feed.groupBy("part", utc_minute(F.col("arrival_ts")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_records"), _n(line.isNull()).alias("n_null"),
                 F.coalesce(F.sum(utf8_length(line)), F.lit(0)).cast("bigint").alias("n_bytes")))


def feed_quality(marked_parsed: DataFrame) -> DataFrame:
    """Per-partition health from records carrying ``is_repeat`` and the parse ``reason``."""
    seq = F.col("seq")
    rejected = ~F.col("_ok")
    return (marked_parsed.groupBy("part")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 _n(F.col("line").isNull()).alias("n_null"),
                 _n(F.col("is_repeat")).alias("n_repeats"),
                 _n(rejected).alias("n_rejected"),
                 _n(~rejected).alias("n_accepted"),
                 F.min(seq).alias("min_seq"), F.max(seq).alias("max_seq"))
            .withColumn("n_missing", F.col("max_seq") - F.col("min_seq") + 1 - F.col("n_records")))


def epoch_unit_audit(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """Per partition, how accepted epochs were read: seconds, milliseconds, other, and how
    many lost a fraction."""
    f1 = trim_control(field(comma_fields(F.col(line_col)), 1))
    dec = E.to_decimal(F.when(is_decimal_text(f1), f1))
    n = E.truncated_integer(dec)
    digits = F.length(n.cast("string"))
    ok = parsed.filter(F.col("_ok"))
    return (ok.groupBy("part")
            .agg(_n(digits == 10).alias("n_seconds"), _n(digits == 13).alias("n_millis"),
                 _n((digits != 10) & (digits != 13)).alias("n_other"),
                 _n(dec != n.cast(E.EPOCH_DECIMAL)).alias("n_fraction_lost")))


def discrete_quantiles(df: DataFrame, group: Sequence[str], value: str,
                       quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact discrete quantiles: for ``name -> (num, den)`` the smallest value with at least
    ``num/den`` of the group's values at or below it. Values are first counted per distinct
    value (partial aggregation), then a running count per group picks each quantile, so memory
    grows with distinct values rather than rows. Integer arithmetic keeps the rule exact."""
    group = list(group)
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    run = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*group)
    x = (counts.withColumn("_cum", F.sum("_c").over(run))
         .withColumn("_tot", F.sum("_c").over(tot)))
    aggs = [F.min(F.when(F.col("_cum") * den >= F.col("_tot") * num, F.col(value))).alias(name)
            for name, (num, den) in quantiles.items()]
    return x.groupBy(*group).agg(*aggs)


def arrival_lag_by_hour(reports: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: report count, exact median and 99th percentile lag, maximum lag
    and how many lag more than a minute."""
    x = reports.select(utc_hour(F.col("arrival_ts")).alias("hour"),
                       E.elapsed_ms(F.col("ts_ms"), whole_millis(F.col("arrival_ts"))).alias("lag_ms"))
    q = discrete_quantiles(x, ["hour"], "lag_ms", {"p50_lag_ms": (1, 2), "p99_lag_ms": (99, 100)})
    basic = x.groupBy("hour").agg(F.count(F.lit(1)).alias("n_reports"),
                                  F.max("lag_ms").alias("max_lag_ms"),
                                  _n(F.col("lag_ms") > 60_000).alias("n_over_minute"))
    return (basic.join(q, "hour")
            .select("hour", "n_reports", "p50_lag_ms", "p99_lag_ms", "max_lag_ms",
                    "n_over_minute"))
