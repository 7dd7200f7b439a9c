"""Parse raw position lines ``epoch,mmsi,lat,lon`` into typed reports, with a quarantine.

Rules: split at every comma (no quoting); empty fields at the end are dropped and at least four
must remain; fields after the fourth are ignored. Each field is trimmed of U+0000..U+0020.
The epoch is a decimal number (plain or with an exponent); by default it is truncated toward
zero to an integer ``n`` and read as seconds when ``n`` prints as exactly 10 characters, else as
milliseconds. With an explicit unit the value is scaled exactly and keeps its fraction.
The id is kept as text (leading zeros stay); latitude and longitude are finite decimals, never
range-checked. Every epoch whose milliseconds fit 64 bits is accepted; ``ts`` is NULL where a
timestamp cannot hold it. Anything else goes to the quarantine with a short reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.functions import epoch as E
from vesseltrack.functions.text import (comma_fields, field, has_four_fields, is_decimal_text,
                                        trim_control)
from vesseltrack.operators.values import with_values

REASON = "reason"


# One pattern that accepts a whole line: a decimal epoch, any id, decimal lat and lon, each
# number with U+0000..U+0020 padding, then optional further fields.
_PAD = r"[\x00-\x20]*"
_DEC = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
LINE_PATTERN = (rf"(?s)^{_PAD}{_DEC}{_PAD},[^,]*,{_PAD}{_DEC}{_PAD},{_PAD}{_DEC}{_PAD}"
                r"(?:,.*)?\z")


def _finite(c):
    return c.isNotNull() & (F.abs(c) < F.lit(float("inf")))


def parse_lines(df: DataFrame, line_col: str = "line", unit: str | None = None) -> DataFrame:
    """Add ``ts_ms, ts, mmsi, lat, lon`` (NULL unless the line parses), ``_ok`` and ``reason``
    (NULL when the line parses).

    ``unit=None`` applies the digit-count rule; ``"seconds"`` or ``"milliseconds"`` declares it.
    Acceptance is one regular expression over the line plus range checks. Each line is split and
    converted once, whatever reads the result; the reject label is only worked out for the rows
    that need it.
    """
    line = F.col(line_col)
    x = with_values(df, _fields=comma_fields(line), _shape=F.coalesce(line.rlike(LINE_PATTERN), F.lit(False)))
    f1, f2, f3, f4 = (trim_control(field(F.col("_fields"), i)) for i in (1, 2, 3, 4))
    x = with_values(x, _epoch=E.nearest_integer(f1) if unit is None else E.explicit_millis(E.to_decimal(f1), unit),
                    _lat=f3.try_cast("double"), _lon=f4.try_cast("double"))
    x = with_values(x, _ts=E.guessed_millis(F.col("_epoch")) if unit is None else F.col("_epoch"))
    ok = (F.col("_shape") & F.col("_ts").isNotNull()
          & _finite(F.col("_lat")) & _finite(F.col("_lon")))
    x = x.withColumn("_ok", ok)
    reason = (F.when(F.col("_ok"), F.lit(None).cast("string"))
              .when(line.isNull(), F.lit("null_line"))
              .when(~has_four_fields(line), F.lit("too_few_fields"))
              .when(~is_decimal_text(f1), F.lit("bad_epoch"))
              .when(F.col("_ts").isNull(), F.lit("epoch_out_of_range"))
              .when(~is_decimal_text(f3) | ~_finite(F.col("_lat")), F.lit("bad_lat"))
              .otherwise(F.lit("bad_lon")))
    keep = F.col("_ok")
    x = x.withColumns({
        REASON: reason,
        "ts_ms": F.when(keep, F.col("_ts")),
        "mmsi": F.when(keep, f2),
        "lat": F.when(keep, F.col("_lat")),
        "lon": F.when(keep, F.col("_lon")),
    })
    return (x.withColumn("ts", E.to_timestamp(F.col("ts_ms")))
            .drop("_fields", "_epoch", "_shape", "_ts", "_lat", "_lon"))


def fail_fast(parsed: DataFrame, key_cols: tuple[str, ...] = ("part", "seq")) -> DataFrame:
    """Stop the job on the first unparseable record instead of quarantining it."""
    msg = F.concat_ws(" ", F.lit("unparseable record"),
                      *[F.col(c).cast("string") for c in key_cols], F.col(REASON))
    return parsed.withColumn("_ok", F.when(~F.col("_ok"), F.raise_error(msg)).otherwise(F.lit(True)))


def parse_reports(df: DataFrame, line_col: str = "line", unit: str | None = None,
                  keep: tuple[str, ...] = ("part", "seq"), strict: bool = False) -> DataFrame:
    """Typed position reports: ``*keep, ts_ms, ts, mmsi, lat, lon``; rejects left out."""
    parsed = parse_lines(df, line_col, unit)
    if strict:
        parsed = fail_fast(parsed, keep)
    return parsed.filter(F.col("_ok")).select(*keep, "ts_ms", "ts", "mmsi", "lat", "lon")


def rejected_lines(df: DataFrame, line_col: str = "line", unit: str | None = None,
                   keep: tuple[str, ...] = ("part", "seq")) -> DataFrame:
    """Quarantine: ``*keep, line, reason`` for every record that does not parse."""
    parsed = parse_lines(df, line_col, unit)
    return parsed.filter(~F.col("_ok")).select(*keep, F.col(line_col), REASON)
