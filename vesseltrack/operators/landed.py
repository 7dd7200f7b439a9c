"""Landed text files as data: numbered lines, duplicate deliveries and topic messages.

A landed file is one row ``path, modified_ts, size_bytes, body``. Splitting a body into
numbered lines is a projection plus ``posexplode`` inside the task that holds the file, so
files are processed in parallel and no file is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesseltrack.functions.text import comma_fields, field, split_lines, trim_control


def landed_lines(files: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """One row per line: ``path, line_no, line``. LF, CRLF and a CR not followed by LF end a
    line; a final terminator adds no empty line; an empty body has no lines; text is kept
    exactly (byte-order mark, spaces, non-ASCII)."""
    return (files.select(F.col(path_col).alias("path"),
                         F.posexplode(split_lines(F.col(body_col))).alias("_pos", "line"))
            .select("path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files whose body equals the body of an earlier file in ``(modified_ts, path)`` order,
    with the earliest such file as ``original_path``.

    Bodies are compared by length and SHA-256, so no body is shuffled. Each content's earliest
    file is an aggregate, which holds up when very many files (empty ones, say) are equal.
    """
    x = files.select("path", "modified_ts", "size_bytes", F.sha2("body", 256).alias("_sha"))
    place = F.struct("modified_ts", "path")
    first = (x.groupBy("size_bytes", "_sha").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") > 1))
    return (x.join(first, ["size_bytes", "_sha"]).filter(place > F.col("_first"))
            .select("path", "modified_ts", F.col("_first.path").alias("original_path")))


def topic_messages(lines: DataFrame) -> DataFrame:
    """One message per line: ``key`` is the trimmed second comma field (the vessel id), NULL
    when the line has no comma; ``value`` is the line unchanged."""
    parts = comma_fields(F.col("line"))
    key = F.when(F.size(parts) >= 2, trim_control(field(parts, 2)))
    return lines.select("path", "line_no", key.alias("key"), F.col("line").alias("value"))
