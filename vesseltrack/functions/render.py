"""One-line text rendering of an annotated point, as column expressions.

Layout of a rendered event (values in braces are filled in):

    AISEvent{time={T}, mmsi='{M}', isGapStart={B}, isGapEnd={B}, isPause={B},
    isSpeedChange={B}, isTurn={B}, (speed: {V}, angle: {A})}

on one line. ``T`` is the UTC time as ``yyyy-MM-dd HH:mm:ss.f`` with the milliseconds
written without trailing zeros (at least one digit), ``B`` is ``true`` or ``false``, and ``V``,
``A`` are doubles in their shortest round-trip form (``0.0``, ``1.0E-4``, ``2.5E7``, ``NaN``).
"""

from __future__ import annotations

import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vesseltrack.functions.epoch import to_timestamp


def event_time_text(ts_ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (UTC) plus ``.`` and the milliseconds without trailing zeros;
    the bare number where a timestamp cannot hold it."""
    ms = F.pmod(ts_ms, F.lit(1000))
    secs = to_timestamp(F.try_subtract(ts_ms, ms))
    frac = F.regexp_replace(F.lpad(ms.cast("string"), 3, "0"), "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    text = F.concat(F.date_format(secs, "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac)
    return F.coalesce(text, ts_ms.cast("string"))


def _bool(c: Column) -> Column:
    return F.when(c, F.lit("true")).otherwise(F.lit("false"))


def java_double_text(x: float) -> str:
    """Shortest digits that read back as ``x`` (Python's float repr), laid out as a Java
    double literal: plain decimal for 1e-3 <= |x| < 1e7 with at least one fraction digit,
    otherwise ``d.dddE<exp>``."""
    if 1e-3 <= abs(x) < 1e7:  # laid out alike in both languages
        return repr(x)
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    mant = ds[0] + "." + (ds[1:] or "0")
    return f"{'-' if sign else ''}{mant}E{len(digits) + exp - 1}"


@F.pandas_udf(StringType())
def _double_text_udf(v: pd.Series) -> pd.Series:
    return pd.Series([java_double_text(x) for x in v.tolist()])


def double_text(c: Column) -> Column:
    """Shortest round-trip decimal form of a double, scientific below 1e-3 and from 1e7.

    Spark's own double-to-string cast follows the JVM, whose older releases sometimes print
    more digits than needed, so an Arrow-batched helper formats the values."""
    return F.when(c.isNotNull(), _double_text_udf(c))


def rendered_event(ts_ms: str = "ts_ms", mmsi: str = "mmsi") -> Column:
    return F.concat(
        F.lit("AISEvent{time="), event_time_text(F.col(ts_ms)),
        F.lit(", mmsi='"), F.col(mmsi), F.lit("'"),
        F.lit(", isGapStart="), _bool(F.col("is_gap_start")),
        F.lit(", isGapEnd="), _bool(F.col("is_gap_end")),
        F.lit(", isPause="), _bool(F.col("is_pause")),
        F.lit(", isSpeedChange="), _bool(F.col("is_speed_change")),
        F.lit(", isTurn="), _bool(F.col("is_turn")),
        F.lit(", (speed: "), double_text(F.col("speed_kmh")),
        F.lit(", angle: "), double_text(F.col("bearing_deg")), F.lit(")}"))


# Task-side functions of this module travel with the job, so workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
