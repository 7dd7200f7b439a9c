"""Explicit schemas of the raw inputs and of the annotated point rows."""

from pyspark.sql import types as T

# A position topic as stored: partition, offset, broker arrival time, record value.
FEED_SCHEMA = T.StructType([
    T.StructField("part", T.IntegerType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("line", T.StringType(), True),
])

# The sensor topic has the same record shape.
SENSOR_SCHEMA = FEED_SCHEMA

# Landed files as a table: one row per file with its whole body.
LANDING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modified_ts", T.TimestampType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("body", T.StringType(), False),
])

REPORT_COLUMNS = ["part", "seq", "ts_ms", "ts", "mmsi", "lat", "lon"]

SESSION_COLUMNS = ["part", "seq", "mmsi", "ts_ms", "session_start", "is_gap_end", "is_gap_start"]

LEG_COLUMNS = ["part", "seq", "mmsi", "ts_ms", "session_start", "prev_ts_ms",
               "distance_m", "speed_kmh", "bearing_deg"]

FLAG_COLUMNS = ["is_gap_end", "is_gap_start", "is_pause", "is_speed_change", "is_turn"]

ANNOTATED_COLUMNS = ["part", "seq", "mmsi", "ts_ms", "ts", "lat", "lon", "session_start",
                     "prev_ts_ms", "distance_m", "speed_kmh", "bearing_deg", *FLAG_COLUMNS,
                     "is_noisy"]

CLEAN_COLUMNS = ANNOTATED_COLUMNS[:-1]
