"""Reference SQL (DuckDB dialect) stating what the feed plans return.

Each constant is a whole query over views named after the stored tables (``ais_feed``,
``landing_files``, ``sensor_feed``). They are written independently of the Spark operators,
with plain per-key windows, and the tests compare the Spark plans with them.
"""

from __future__ import annotations

ANNOTATION_GAP_MS = 135 * 60_000
ALERT_GAP_MS = 2 * 60_000

_FIELDS = r"""
fields AS (
  SELECT *, string_split(line, ',') AS f FROM {src}),
trimmed AS (
  SELECT *,
    regexp_replace(regexp_replace(f[1], '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS f1,
    regexp_replace(regexp_replace(f[2], '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS f2,
    regexp_replace(regexp_replace(f[3], '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS f3,
    regexp_replace(regexp_replace(f[4], '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS f4
  FROM fields),
numbers AS (
  SELECT *,
    regexp_full_match(coalesce(f1, ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
      AS ok1,
    CASE WHEN regexp_full_match(f1, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(f1 AS DOUBLE)) AS BIGINT) END AS n,
    CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f3 AS DOUBLE) END AS lat_d,
    CASE WHEN regexp_full_match(f4, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f4 AS DOUBLE) END AS lon_d
  FROM trimmed),
parsed AS (
  SELECT *,
    CASE WHEN length(CAST(n AS VARCHAR)) = 10 THEN n * 1000 ELSE n END AS ts_ms,
    CASE WHEN line IS NULL THEN 'null_line'
         WHEN NOT regexp_matches(line, '(?s)^[^,]*,[^,]*,[^,]*,.*[^,]') THEN 'too_few_fields'
         WHEN NOT ok1 THEN 'bad_epoch'
         WHEN n IS NULL THEN 'epoch_out_of_range'
         WHEN lat_d IS NULL OR NOT isfinite(lat_d) THEN 'bad_lat'
         WHEN lon_d IS NULL OR NOT isfinite(lon_d) THEN 'bad_lon' END AS reason,
    line IS NOT NULL AND regexp_matches(line, '(?s)^[^,]*,[^,]*,[^,]*,.*[^,]') AND n IS NOT NULL
      AND lat_d IS NOT NULL AND isfinite(lat_d) AND lon_d IS NOT NULL AND isfinite(lon_d) AS ok
  FROM numbers)"""

_KEPT_FROM = """
kept AS (
  SELECT * EXCLUDE (prev_line) FROM (
    SELECT *, LAG(line) OVER (PARTITION BY part ORDER BY seq) AS prev_line FROM {feed})
  WHERE line IS NULL OR prev_line IS NULL OR line <> prev_line)"""
_KEPT = _KEPT_FROM.format(feed="ais_feed")

DROP_CONSECUTIVE_REPEATS_SQL = "WITH" + _KEPT + "\nSELECT part, seq, arrival_ts, line FROM kept"

PARSE_REPORTS_SQL = ("WITH" + _FIELDS.format(src="ais_feed") + """
SELECT part, seq, ts_ms, make_timestamp(ts_ms * 1000) AS ts, f2 AS mmsi, lat_d AS lat,
       lon_d AS lon
FROM parsed WHERE ok""")

REJECTED_LINES_SQL = ("WITH" + _FIELDS.format(src="ais_feed") + """
SELECT part, seq, line, reason FROM parsed WHERE reason IS NOT NULL""")


def _annotated(gap_ms: int, wrap: bool = False, skip_second: bool = False,
               feed: str = "ais_feed", prelude: str = "") -> str:
    db = "least(abs(b - b0), 360 - abs(b - b0))" if wrap else "abs(b - b0)"
    second = "(NOT is_gap_end AND prev_first)" if skip_second else "FALSE"
    return ("WITH" + prelude + _KEPT_FROM.format(feed=feed) + "," + _FIELDS.format(src="kept") + f""",
reports AS (
  SELECT part, seq, ts_ms, f2 AS mmsi, lat_d AS lat, lon_d AS lon FROM parsed WHERE ok),
nb AS (
  SELECT *,
    LAG(ts_ms) OVER w AS p1_ts, LAG(lat) OVER w AS p1_lat, LAG(lon) OVER w AS p1_lon,
    LAG(ts_ms, 2) OVER w AS p2_ts, LAG(lat, 2) OVER w AS p2_lat, LAG(lon, 2) OVER w AS p2_lon,
    LEAD(ts_ms) OVER w AS n1_ts
  FROM reports WINDOW w AS (PARTITION BY mmsi ORDER BY ts_ms, part, seq)),
edges AS (
  SELECT *,
    p1_ts IS NULL OR ts_ms - p1_ts > {gap_ms} AS is_gap_end,
    n1_ts IS NULL OR n1_ts - ts_ms > {gap_ms} AS is_last,
    p2_ts IS NULL OR p1_ts - p2_ts > {gap_ms} AS prev_first
  FROM nb),
sess AS (
  SELECT *,
    MAX(CASE WHEN is_gap_end THEN ts_ms END) OVER (PARTITION BY mmsi ORDER BY ts_ms, part, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start_ms
  FROM edges),
geo AS (
  SELECT *,
    2 * 6367000.0 * asin(sqrt(
        sin((radians(lat) - radians(p1_lat)) / 2) * sin((radians(lat) - radians(p1_lat)) / 2)
      + cos(radians(lat)) * cos(radians(p1_lat))
        * (sin((radians(lon) - radians(p1_lon)) / 2) * sin((radians(lon) - radians(p1_lon)) / 2))
    )) AS d1,
    degrees(atan2(sin(radians(lon) - radians(p1_lon)) * cos(radians(lat)),
        cos(radians(p1_lat)) * sin(radians(lat))
        - sin(radians(p1_lat)) * cos(radians(lat)) * cos(radians(lon) - radians(p1_lon)))) AS b1,
    (ts_ms - p1_ts) // 1000 AS s1,
    2 * 6367000.0 * asin(sqrt(
        sin((radians(p1_lat) - radians(p2_lat)) / 2) * sin((radians(p1_lat) - radians(p2_lat)) / 2)
      + cos(radians(p1_lat)) * cos(radians(p2_lat))
        * (sin((radians(p1_lon) - radians(p2_lon)) / 2) * sin((radians(p1_lon) - radians(p2_lon)) / 2))
    )) AS d0,
    degrees(atan2(sin(radians(p1_lon) - radians(p2_lon)) * cos(radians(p1_lat)),
        cos(radians(p2_lat)) * sin(radians(p1_lat))
        - sin(radians(p2_lat)) * cos(radians(p1_lat)) * cos(radians(p1_lon) - radians(p2_lon)))) AS b0r,
    (p1_ts - p2_ts) // 1000 AS s0
  FROM sess),
legs AS (
  SELECT *,
    CASE WHEN is_gap_end THEN 0.0 ELSE d1 END AS distance_m,
    CASE WHEN is_gap_end THEN 0.0
         WHEN isnan(d1) THEN 'NaN'::DOUBLE
         WHEN s1 = 0 THEN CASE WHEN d1 = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END
         ELSE d1 / s1 * 3.6 END AS v,
    CASE WHEN is_gap_end THEN 0.0 WHEN b1 < 0 THEN b1 + 360 ELSE b1 END AS b,
    CASE WHEN is_gap_end OR prev_first THEN 0.0
         WHEN isnan(d0) THEN 'NaN'::DOUBLE
         WHEN s0 = 0 THEN CASE WHEN d0 = 0 THEN 'NaN'::DOUBLE ELSE 'Infinity'::DOUBLE END
         ELSE d0 / s0 * 3.6 END AS v0,
    CASE WHEN is_gap_end OR prev_first THEN 0.0 WHEN b0r < 0 THEN b0r + 360 ELSE b0r END AS b0
  FROM geo),
annotated AS (
  SELECT part, seq, mmsi, ts_ms, make_timestamp(ts_ms * 1000) AS ts, lat, lon,
    make_timestamp(session_start_ms * 1000) AS session_start,
    CASE WHEN NOT is_gap_end THEN p1_ts END AS prev_ts_ms,
    distance_m, v AS speed_kmh, b AS bearing_deg,
    is_gap_end, is_last AND NOT is_gap_end AS is_gap_start,
    NOT is_gap_end AND NOT isnan(v) AND v < 1.852 AS is_pause,
    NOT is_gap_end AND NOT {second} AND NOT isnan(v - v0) AND abs(v - v0) > 0.463
      AS is_speed_change,
    NOT is_gap_end AND NOT {second} AND NOT isnan({db}) AND {db} > 15 AS is_turn,
    NOT is_gap_end AND ((NOT isnan(v) AND v > 55.56)
                        OR (NOT {second} AND NOT isnan({db}) AND {db} > 60)) AS is_noisy,
    v - v0 AS speed_delta_kmh, b - b0 AS bearing_delta_deg, is_gap_end AS first_row
  FROM legs)""")


_ANNOTATED_135 = _annotated(ANNOTATION_GAP_MS)
_ANNOTATED_2 = _annotated(ALERT_GAP_MS)

_POINT = ("part, seq, mmsi, ts_ms, ts, lat, lon, session_start, prev_ts_ms, distance_m, "
          "speed_kmh, bearing_deg, is_gap_end, is_gap_start, is_pause, is_speed_change, is_turn")

SESSION_POINTS_SQL = _ANNOTATED_135 + """
SELECT part, seq, mmsi, ts_ms, session_start, is_gap_end, is_gap_start FROM annotated"""

TRACK_LEGS_SQL = _ANNOTATED_135 + """
SELECT part, seq, mmsi, ts_ms, session_start, prev_ts_ms, distance_m, speed_kmh, bearing_deg
FROM annotated"""

ANNOTATED_POINTS_SQL = _ANNOTATED_135 + f"\nSELECT {_POINT}, is_noisy FROM annotated"

ANNOTATE_TRAJECTORIES_SQL = _ANNOTATED_135 + f"\nSELECT {_POINT} FROM annotated WHERE NOT is_noisy"

ALERT_CLEAN_POINTS_SQL = _ANNOTATED_2 + f"\nSELECT {_POINT} FROM annotated WHERE NOT is_noisy"

_CLEAN_135 = _ANNOTATED_135 + ", clean AS (SELECT * FROM annotated WHERE NOT is_noisy)"
_CLEAN_2 = _ANNOTATED_2 + ", clean AS (SELECT * FROM annotated WHERE NOT is_noisy)"

MOVEMENT_FLAGS_WRAPPED_BEARING_SQL = _annotated(ANNOTATION_GAP_MS, wrap=True) + """
SELECT part, seq, mmsi, ts_ms, is_pause, is_speed_change, is_turn, is_noisy FROM annotated"""

MOVEMENT_FLAGS_SKIP_FIRST_DELTA_SQL = _annotated(ANNOTATION_GAP_MS, skip_second=True) + """
SELECT part, seq, mmsi, ts_ms, is_pause, is_speed_change, is_turn, is_noisy FROM annotated"""

PAUSE_POINTS_SQL = _CLEAN_135 + """
SELECT part, seq, mmsi, ts, lat, lon, speed_kmh FROM clean WHERE is_pause"""

SPEED_CHANGE_POINTS_SQL = _CLEAN_135 + """
SELECT part, seq, mmsi, ts, lat, lon, speed_kmh, speed_delta_kmh FROM clean WHERE is_speed_change"""

TURN_POINTS_SQL = _CLEAN_135 + """
SELECT part, seq, mmsi, ts, lat, lon, bearing_deg, bearing_delta_deg FROM clean WHERE is_turn"""

NOISY_POINTS_SQL = _ANNOTATED_135 + """
SELECT part, seq, mmsi, ts, lat, lon, speed_kmh, bearing_deg, bearing_delta_deg
FROM annotated WHERE is_noisy"""

CRITICAL_POINTS_SQL = _CLEAN_135 + """
SELECT part, seq, mmsi, ts, lat, lon, speed_kmh, bearing_deg, is_gap_end, is_gap_start, is_pause,
       is_speed_change, is_turn
FROM clean WHERE is_gap_end OR is_gap_start OR is_pause OR is_speed_change OR is_turn"""

COMMUNICATION_GAPS_SQL = _ANNOTATED_135 + """
SELECT mmsi, make_timestamp(p1_ts * 1000) AS silence_start, ts AS silence_end,
       (ts_ms - p1_ts) / 1000.0 AS silence_s
FROM annotated JOIN (SELECT part AS p, seq AS q, p1_ts FROM legs) l ON part = p AND seq = q
WHERE is_gap_end AND p1_ts IS NOT NULL"""

SESSION_REPORT_COUNTS_SQL = _ANNOTATED_135 + """
SELECT mmsi, session_start, count(*) AS n_reports FROM annotated GROUP BY mmsi, session_start"""

SESSION_SUMMARIES_SQL = _CLEAN_135 + """
SELECT mmsi, session_start, max(ts) AS session_end, count(*) AS n_points,
       count(*) FILTER (WHERE is_pause) AS n_pauses,
       count(*) FILTER (WHERE is_speed_change) AS n_speed_changes,
       count(*) FILTER (WHERE is_turn) AS n_turns, sum(distance_m) AS distance_m,
       max(CASE WHEN NOT isnan(speed_kmh) THEN speed_kmh END) AS max_speed_kmh
FROM clean GROUP BY mmsi, session_start"""

SESSION_TRACKS_SQL = _CLEAN_135 + """
SELECT mmsi, session_start, count(*) AS n_points,
       list({'ts': ts, 'lat': lat, 'lon': lon} ORDER BY ts_ms, part, seq) AS points
FROM clean GROUP BY mmsi, session_start"""

DAILY_VESSEL_DISTANCE_SQL = _CLEAN_135 + """
SELECT mmsi, CAST(ts AS DATE) AS day, count(*) AS n_points, sum(distance_m / 1000.0) AS distance_km
FROM clean GROUP BY mmsi, CAST(ts AS DATE)"""

VESSEL_EVENT_COUNTS_SQL = _ANNOTATED_135 + """
SELECT mmsi, count(*) AS n_reports, count(*) FILTER (WHERE is_gap_end) AS n_sessions,
       count(*) FILTER (WHERE is_gap_end) AS n_gap_end,
       count(*) FILTER (WHERE is_gap_start) AS n_gap_start,
       count(*) FILTER (WHERE is_pause) AS n_pause,
       count(*) FILTER (WHERE is_speed_change) AS n_speed_change,
       count(*) FILTER (WHERE is_turn) AS n_turn, count(*) FILTER (WHERE is_noisy) AS n_noisy,
       count(*) FILTER (WHERE NOT is_noisy) AS n_clean,
       count(*) FILTER (WHERE NOT is_noisy AND (is_gap_end OR is_gap_start OR is_pause
                                                OR is_speed_change OR is_turn)) AS n_critical
FROM annotated GROUP BY mmsi"""

REAPPEARANCES_SQL = _CLEAN_2 + """
SELECT part, seq, mmsi, ts, lat, lon FROM clean WHERE is_gap_end"""

PAUSE_ONSETS_SQL = _CLEAN_2 + """
SELECT part, seq, mmsi, before_ts, ts AS pause_ts FROM (
  SELECT *, LAG(is_pause) OVER w AS prev_pause, LAG(ts) OVER w AS before_ts
  FROM clean WINDOW w AS (PARTITION BY mmsi ORDER BY ts_ms, part, seq))
WHERE is_pause AND NOT prev_pause"""

LONG_TERM_STOP_ALERTS_SQL = _CLEAN_2 + """
SELECT mmsi, ts AS start_ts, n1_ts AS pause_ts, n2_ts AS end_ts, 'LongTermStop Event' AS alert
FROM (
  SELECT *, LEAD(is_pause) OVER w AS n1_pause, LEAD(ts) OVER w AS n1_ts,
         LEAD(is_gap_start, 2) OVER w AS n2_gs, LEAD(ts, 2) OVER w AS n2_ts,
         LEAD(ts_ms, 2) OVER w AS n2_ms
  FROM clean WINDOW w AS (PARTITION BY mmsi ORDER BY ts_ms, part, seq))
WHERE is_gap_end AND n1_pause AND n2_gs AND n2_ms - ts_ms < 20000"""

PAUSE_EPISODES_SQL = _CLEAN_135 + """
, runs AS (
  SELECT *, SUM(CASE WHEN is_pause AND NOT coalesce(prev_pause, FALSE) THEN 1 ELSE 0 END)
              OVER (PARTITION BY mmsi ORDER BY ts_ms, part, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM (SELECT *, LAG(is_pause) OVER (PARTITION BY mmsi ORDER BY ts_ms, part, seq) AS prev_pause
        FROM clean))
SELECT arg_min(part, struct_pack(ts_ms, part, seq)) AS part,
       arg_min(seq, struct_pack(ts_ms, part, seq)) AS seq, mmsi, session_start,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_points, avg(lat) AS lat_mean,
       avg(lon) AS lon_mean
FROM runs WHERE is_pause GROUP BY mmsi, session_start, run_id"""

LONG_TERM_STOP_ALERTS_AS_RUN_SQL = _ANNOTATED_2 + """
, second AS (
  SELECT mmsi, session_start, count(*) AS n_clean,
         coalesce(bool_or(rn = 2 AND is_pause), FALSE) AS hit
  FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, session_start
                                     ORDER BY ts_ms, part, seq) AS rn
        FROM annotated WHERE NOT is_noisy)
  GROUP BY mmsi, session_start),
closes AS (
  SELECT a.mmsi, a.session_start, max(a.ts_ms) + 119999 AS close_ms
  FROM annotated a GROUP BY a.mmsi, a.session_start),
ordered AS (
  SELECT c.*, coalesce(s.n_clean, 0) AS n_clean, coalesce(s.hit, FALSE) AS hit,
         row_number() OVER (ORDER BY close_ms, c.mmsi) AS ord,
         LEAD(close_ms) OVER (ORDER BY close_ms, c.mmsi) AS next_close
  FROM closes c LEFT JOIN second s USING (mmsi, session_start)),
hits AS (
  SELECT mmsi AS hit_mmsi, session_start AS hit_session_start, ord AS hit_ord,
         CASE WHEN n_clean >= 3 THEN close_ms ELSE next_close END AS c3
  FROM ordered WHERE hit)
SELECT j.mmsi, j.session_start, h.hit_mmsi, h.hit_session_start, 'LongTermStop Event' AS alert
FROM hits h JOIN ordered j ON j.ord <= h.hit_ord AND h.c3 - j.close_ms < 20000
WHERE h.c3 IS NOT NULL"""

_FEED_REPORTS = "WITH" + _KEPT + "," + _FIELDS.format(src="kept") + """,
reports AS (SELECT part, seq, arrival_ts, ts_ms, make_timestamp(ts_ms * 1000) AS ts, f2 AS mmsi,
                   lat_d AS lat, lon_d AS lon FROM parsed WHERE ok)"""

_ALL_REPORTS = "WITH" + _FIELDS.format(src="ais_feed") + """,
reports AS (SELECT part, seq, arrival_ts, ts_ms, make_timestamp(ts_ms * 1000) AS ts, f2 AS mmsi,
                   lat_d AS lat, lon_d AS lon, f1 FROM parsed WHERE ok)"""

TOP_REPORTING_VESSELS_SQL = _FEED_REPORTS + """
SELECT CAST(row_number() OVER (ORDER BY n_reports DESC, mmsi) AS INTEGER) AS rank, mmsi, n_reports
FROM (SELECT mmsi, count(*) AS n_reports FROM reports GROUP BY mmsi)
ORDER BY n_reports DESC, mmsi LIMIT 10"""

HOURLY_ACTIVE_VESSELS_SQL = _FEED_REPORTS + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS n_reports, count(DISTINCT mmsi) AS n_vessels
FROM reports GROUP BY 1"""

LAST_KNOWN_POSITIONS_SQL = _FEED_REPORTS + """
SELECT mmsi, ts, lat, lon, part, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY mmsi
                               ORDER BY ts_ms DESC, arrival_ts DESC, part DESC, seq DESC) AS rn
  FROM reports WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
WHERE rn = 1"""

DEDUPE_REPORTS_SQL = _ALL_REPORTS + """
SELECT mmsi, ts_ms, lat, lon, arg_min(part, struct_pack(arrival_ts, part, seq)) AS part,
       arg_min(seq, struct_pack(arrival_ts, part, seq)) AS seq, count(*) AS n_copies
FROM reports GROUP BY mmsi, ts_ms, lat, lon"""

INVALID_POSITIONS_SQL = _ALL_REPORTS + """
SELECT part, seq, mmsi, ts_ms, lat, lon FROM reports
WHERE lat < -90 OR lat > 90 OR lon < -180 OR lon > 180"""

OUT_OF_ORDER_REPORTS_SQL = _ALL_REPORTS + """
SELECT part, seq, mmsi, ts_ms, arrival_ts, max_before - ts_ms AS lateness_ms FROM (
  SELECT *, max(ts_ms) OVER (PARTITION BY mmsi ORDER BY arrival_ts, part, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM reports)
WHERE max_before > ts_ms"""

ARRIVAL_LAG_BY_HOUR_SQL = _ALL_REPORTS + """
, lags AS (
  SELECT date_trunc('hour', arrival_ts) AS hour,
         CAST(floor(epoch_us(arrival_ts) / 1000) AS BIGINT) - ts_ms AS lag_ms FROM reports),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY lag_ms) AS r,
         count(*) OVER (PARTITION BY hour) AS n FROM lags)
SELECT hour, max(n) AS n_reports,
       min(CASE WHEN r * 2 >= n THEN lag_ms END) AS p50_lag_ms,
       min(CASE WHEN r * 100 >= n * 99 THEN lag_ms END) AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms, count(*) FILTER (WHERE lag_ms > 60000) AS n_over_minute
FROM ranked GROUP BY hour"""

EPOCH_UNIT_AUDIT_SQL = _ALL_REPORTS + """
, n AS (SELECT part, f1, CAST(trunc(CAST(f1 AS DOUBLE)) AS BIGINT) AS n FROM reports)
SELECT part,
       count(*) FILTER (WHERE length(CAST(n AS VARCHAR)) = 10) AS n_seconds,
       count(*) FILTER (WHERE length(CAST(n AS VARCHAR)) = 13) AS n_millis,
       count(*) FILTER (WHERE length(CAST(n AS VARCHAR)) NOT IN (10, 13)) AS n_other,
       count(*) FILTER (WHERE CAST(f1 AS DOUBLE) <> n) AS n_fraction_lost
FROM n GROUP BY part"""

FOREIGN_SENSOR_LINES_SQL = r"""
SELECT part, seq, line FROM ais_feed
WHERE line IS NOT NULL AND regexp_full_match(regexp_replace(line, '\r$', ''),
  '-?[0-9]+,-?[0-9]+,-?([0-9]+[.]?[0-9]*|[.][0-9]+),-?([0-9]+[.]?[0-9]*|[.][0-9]+),-?([0-9]+[.]?[0-9]*|[.][0-9]+),-?[0-9]+')"""

FEED_VOLUME_PER_MINUTE_SQL = """
SELECT part, date_trunc('minute', arrival_ts) AS minute, count(*) AS n_records,
       count(*) FILTER (WHERE line IS NULL) AS n_null,
       CAST(coalesce(sum(octet_length(encode(line))), 0) AS BIGINT) AS n_bytes
FROM ais_feed GROUP BY 1, 2"""

FEED_QUALITY_BY_PARTITION_SQL = "WITH" + _FIELDS.format(src="ais_feed") + """,
rep AS (
  SELECT part, seq, coalesce(line = LAG(line) OVER (PARTITION BY part ORDER BY seq), FALSE) AS is_rep
  FROM ais_feed)
SELECT p.part, count(*) AS n_records, count(*) FILTER (WHERE p.line IS NULL) AS n_null,
       count(*) FILTER (WHERE is_rep) AS n_repeats,
       count(*) FILTER (WHERE NOT ok OR ok IS NULL) AS n_rejected,
       count(*) FILTER (WHERE ok) AS n_accepted, min(p.seq) AS min_seq, max(p.seq) AS max_seq,
       max(p.seq) - min(p.seq) + 1 - count(*) AS n_missing
FROM parsed p JOIN rep r ON p.part = r.part AND p.seq = r.seq GROUP BY p.part"""

# Landed files as numbered lines: each LF, CRLF or lone CR ends a line, a final terminator adds
# no empty line, an empty body has none.
_LINES = r"""
split AS (
  SELECT path, regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM landing_files WHERE body <> ''),
lines AS (
  SELECT path, CAST(generate_subscripts(ls, 1) AS BIGINT) AS line_no, unnest(ls) AS line
  FROM split)"""

READ_LANDED_FILES_SQL = "WITH" + _LINES + "\nSELECT path, line_no, line FROM lines"

PUBLISH_FILES_TO_TOPIC_SQL = "WITH" + _LINES + r""",
keyed AS (SELECT *, string_split(line, ',') AS f FROM lines)
SELECT path, line_no,
       CASE WHEN len(f) >= 2 THEN regexp_replace(regexp_replace(f[2], '^[\x00-\x20]+', ''),
                                                 '[\x00-\x20]+$', '') END AS key,
       line AS value
FROM keyed"""

DUPLICATE_LANDED_FILES_SQL = """
SELECT path, modified_ts, original_path FROM (
  SELECT path, modified_ts,
         first_value(path) OVER (PARTITION BY body ORDER BY modified_ts, path) AS original_path,
         row_number() OVER (PARTITION BY body ORDER BY modified_ts, path) AS rn
  FROM landing_files)
WHERE rn > 1"""

_LANDED_FEED = "WITH" + _LINES + """,
landed_feed AS (SELECT path AS part, line_no AS seq, line FROM lines),"""

REJECTED_FILE_LINES_SQL = (_LANDED_FEED + _KEPT_FROM.format(feed="landed_feed") + ","
                           + _FIELDS.format(src="kept") + """
SELECT part AS path, seq AS line_no, line, reason FROM parsed WHERE reason IS NOT NULL""")

REPLAY_FILES_IN_TIME_ORDER_SQL = _LANDED_FEED + _FIELDS.format(src="landed_feed") + """
SELECT row_number() OVER (ORDER BY ts_ms, part, seq) AS position, part AS path, seq AS line_no,
       ts_ms, line
FROM parsed WHERE ok"""

ANNOTATE_LANDED_FILES_SQL = _annotated(
    ANNOTATION_GAP_MS, feed="landed_feed", prelude=(_LINES + """,
landed_feed AS (SELECT path AS part, line_no AS seq, line FROM lines),""")) + """
SELECT part AS path, seq AS line_no, mmsi, ts_ms, ts, lat, lon, session_start, prev_ts_ms,
       distance_m, speed_kmh, bearing_deg, is_gap_end, is_gap_start, is_pause, is_speed_change,
       is_turn
FROM annotated WHERE NOT is_noisy"""

SENSOR_FEED_MONITOR_SQL = """
SELECT part, seq, 'Stream Value: ' || coalesce(line, 'null') AS tagged FROM sensor_feed"""

ARCHIVE_TOPIC_TO_TEXT_SQL = r"""
SELECT regexp_replace(line, '\r$', '') AS line FROM ais_feed WHERE line IS NOT NULL"""

ALL = {
    "drop_consecutive_repeats": DROP_CONSECUTIVE_REPEATS_SQL,
    "parse_reports": PARSE_REPORTS_SQL,
    "rejected_lines": REJECTED_LINES_SQL,
    "session_points": SESSION_POINTS_SQL,
    "track_legs": TRACK_LEGS_SQL,
    "annotated_points": ANNOTATED_POINTS_SQL,
    "annotate_trajectories": ANNOTATE_TRAJECTORIES_SQL,
    "alert_clean_points": ALERT_CLEAN_POINTS_SQL,
    "movement_flags_wrapped_bearing": MOVEMENT_FLAGS_WRAPPED_BEARING_SQL,
    "movement_flags_skip_first_delta": MOVEMENT_FLAGS_SKIP_FIRST_DELTA_SQL,
    "pause_points": PAUSE_POINTS_SQL,
    "speed_change_points": SPEED_CHANGE_POINTS_SQL,
    "turn_points": TURN_POINTS_SQL,
    "noisy_points": NOISY_POINTS_SQL,
    "critical_points": CRITICAL_POINTS_SQL,
    "communication_gaps": COMMUNICATION_GAPS_SQL,
    "session_report_counts": SESSION_REPORT_COUNTS_SQL,
    "session_summaries": SESSION_SUMMARIES_SQL,
    "session_tracks": SESSION_TRACKS_SQL,
    "daily_vessel_distance": DAILY_VESSEL_DISTANCE_SQL,
    "vessel_event_counts": VESSEL_EVENT_COUNTS_SQL,
    "reappearances": REAPPEARANCES_SQL,
    "pause_onsets": PAUSE_ONSETS_SQL,
    "long_term_stop_alerts": LONG_TERM_STOP_ALERTS_SQL,
    "pause_episodes": PAUSE_EPISODES_SQL,
    "long_term_stop_alerts_as_run": LONG_TERM_STOP_ALERTS_AS_RUN_SQL,
    "top_reporting_vessels": TOP_REPORTING_VESSELS_SQL,
    "hourly_active_vessels": HOURLY_ACTIVE_VESSELS_SQL,
    "last_known_positions": LAST_KNOWN_POSITIONS_SQL,
    "dedupe_reports": DEDUPE_REPORTS_SQL,
    "invalid_positions": INVALID_POSITIONS_SQL,
    "out_of_order_reports": OUT_OF_ORDER_REPORTS_SQL,
    "arrival_lag_by_hour": ARRIVAL_LAG_BY_HOUR_SQL,
    "epoch_unit_audit": EPOCH_UNIT_AUDIT_SQL,
    "foreign_sensor_lines": FOREIGN_SENSOR_LINES_SQL,
    "feed_volume_per_minute": FEED_VOLUME_PER_MINUTE_SQL,
    "feed_quality_by_partition": FEED_QUALITY_BY_PARTITION_SQL,
    "read_landed_files": READ_LANDED_FILES_SQL,
    "publish_files_to_topic": PUBLISH_FILES_TO_TOPIC_SQL,
    "duplicate_landed_files": DUPLICATE_LANDED_FILES_SQL,
    "rejected_file_lines": REJECTED_FILE_LINES_SQL,
    "annotate_landed_files": ANNOTATE_LANDED_FILES_SQL,
    "replay_files_in_time_order": REPLAY_FILES_IN_TIME_ORDER_SQL,
}
