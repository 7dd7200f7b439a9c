"""Text helpers as native column expressions: trimming, field access, line splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set stripped from both ends of each field (control bytes,
# tab, CR, LF and space; a no-break space is kept).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# A plain decimal number with an optional exponent: 12, -1.5, .5, 1., 1.6937856E9, 1e-3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Line terminators of text files: CRLF, lone CR, lone LF.
LINE_BREAK_PATTERN = "\r\n|\r|\n"


def trim_control(c: Column) -> Column:
    """Strip U+0000..U+0020 from both ends."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def comma_fields(line: Column) -> Column:
    """Split at every comma, keeping empty fields (no quoting)."""
    return F.split(line, ",", -1)


def field(fields: Column, i: int) -> Column:
    """1-based field access that yields NULL past the end instead of failing."""
    return F.try_element_at(fields, F.lit(i))


def has_four_fields(line: Column) -> Column:
    """At least four comma-separated fields remain once empty fields at the end are dropped,
    that is some field from the fourth on is non-empty. One regex, so the projection stays in
    whole-stage code generation."""
    return F.coalesce(line.rlike(r"(?s)^[^,]*,[^,]*,[^,]*,.*[^,]"), F.lit(False))


def is_decimal_text(c: Column) -> Column:
    """True when the text is a finite decimal literal (no NaN, Infinity or N/A)."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def drop_one_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def split_lines(body: Column) -> Column:
    """Lines of a text body: LF, CRLF and CR end a line, a final terminator adds no empty line,
    and an empty body has no lines."""
    stripped = F.regexp_replace(body, "(\r\n|\r|\n)\\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, LINE_BREAK_PATTERN, -1))


def utf8_length(c: Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(c)
