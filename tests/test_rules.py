"""Hand-sized cases for the parsing, repeat, session, leg, flag, file and pattern rules."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

import compare as C
from vesseltrack.config import Layout, Thresholds
from vesseltrack.functions.render import java_double_text
from vesseltrack.operators import landed as L
from vesseltrack.operators.movement import annotate
from vesseltrack.operators.parse import parse_reports, rejected_lines
from vesseltrack.operators.repeats import drop_consecutive_repeats
from vesseltrack.operators.sessions import plan_vessel_buckets, with_vessel_buckets
from vesseltrack.plans.common import feed_reports
from vesseltrack.schemas import FEED_SCHEMA, LANDING_SCHEMA
from vesseltrack.sources.tables import read_feed

T0 = dt.datetime(2023, 9, 4)


def feed(spark, lines, part=0):
    """Feed rows with consecutive offsets; lines are made up for the test."""
    rows = [(part, i, T0 + dt.timedelta(seconds=i), ln) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_epoch_forms_and_fields(spark):
    lines = [
        "1693785600.0,244000001,54.1,4.2",
        "1693785600,244000001,54.1,4.2",
        "1693785600123,244000001,54.1,4.2",
        "1693785600.25,244000001,54.1,4.2",
        "1.6937856E9,244000001,54.1,4.2",
        "123456789,244000001,54.1,4.2",
        "0.0, 244000001\t,54.1,4.2",
        "1693785600,001234567,54.1,4.2,12.5,270",
        "1693785600,244000001,54.1,4.2,",
        "1693785600,244000001,91,181\r",
    ]
    got = by_seq(parse_reports(feed(spark, lines)), "ts_ms", "mmsi", "lat", "lon")
    assert got[0] == (1693785600000, "244000001", 54.1, 4.2)
    assert got[1][0] == got[4][0] == got[3][0] == 1693785600000
    assert got[2][0] == 1693785600123
    assert got[5][0] == 123456789
    assert got[6][:2] == (0, "244000001")
    assert got[7][1] == "001234567"
    assert 8 in got and got[9][2:] == (91.0, 181.0)


def test_rejects(spark):
    lines = ["timestamp,mmsi,lat,lon", "", "1693785600,244000001,54.1", "1693785600,1,N/A,4",
             "1693785600,1,NaN,4", "1693785600,1,54,Infinity", "1693785600;1;54;4", None,
             "1693785600,244000001,54.1,,"]
    df = feed(spark, lines)
    assert parse_reports(df).count() == 0
    rej = rejected_lines(df)
    assert rej.count() == len(lines)
    assert rej.filter(F.col("line").isNull()).count() == 1


def test_declared_epoch_unit_keeps_fraction(spark):
    df = feed(spark, ["1693785600.25,1,54,4", "1.6937856E9,1,54,4"])
    got = by_seq(parse_reports(df, unit="seconds"), "ts_ms")
    assert got == {0: (1693785600250,), 1: (1693785600000,)}


def test_epochs_beyond_any_timestamp(spark):
    # Made-up faulty clocks: the year 55643, both ends of 64 bits, and numbers beyond them.
    df = feed(spark, ["1693785600123456,1,54,4", "9223372036854775807,1,54,4", "-9223372036854775808,1,54,4",
                      "9223372036854775808,1,54,4", "-1e30,1,54,4", "1693785600,1,54,4"])
    got = by_seq(parse_reports(df).select("seq", "ts_ms", F.col("ts").isNull().alias("no_ts")), "ts_ms", "no_ts")
    assert got == {0: (1693785600123456, True), 1: ((1 << 63) - 1, True), 2: (-(1 << 63), True),
                   3: ((1 << 63) - 1, True), 4: (-(1 << 63), True), 5: (1693785600000, False)}
    # Milliseconds read as seconds: far in the future, or more than 64 bits hold.
    df = feed(spark, ["1693785600123,1,54,4", "253402300799.999,1,54,4", "9223372036854775807,1,54,4"])
    got = by_seq(parse_reports(df, unit="seconds").select("seq", "ts_ms", F.col("ts").cast("string").alias("ts")), "ts_ms", "ts")
    assert got == {0: (1693785600123000, None), 1: (253402300799999, "9999-12-31 23:59:59.999")}
    assert [r["reason"] for r in rejected_lines(df, unit="seconds").collect()] == ["epoch_out_of_range"]


def test_adjacent_repeats(spark):
    rows = [(0, 1, T0, "A"), (0, 2, T0, "A"), (0, 5, T0, "B"), (0, 6, T0, "A"),
            (0, 7, T0, None), (0, 8, T0, None), (1, 1, T0, "A"), (1, 3, T0, "A ")]
    kept = drop_consecutive_repeats(spark.createDataFrame(rows, FEED_SCHEMA))
    assert sorted((r.part, r.seq) for r in kept.collect()) == [
        (0, 1), (0, 5), (0, 6), (0, 7), (0, 8), (1, 1), (1, 3)]


def test_repeats_split_into_offset_ranges_match(spark, small_dir):
    f = read_feed(spark, small_dir)
    plain = C.spark_rows(drop_consecutive_repeats(f))
    split = C.spark_rows(drop_consecutive_repeats(f, layout=Layout(seq_bucket=37)))
    assert not C.diff(plain, split)


def _annotated(spark, lines, gap_ms=135 * 60_000, th=Thresholds()):
    reports = feed_reports(spark, feed(spark, lines))
    return annotate(reports, gap_ms, th)


def test_leg_geometry_checks(spark):
    lines = ["1693785600,1,0,0", "1693785700,1,1,0",
             "1693785600,2,0,0", "1693785700,2,0,-1",
             "1693785600,3,0,179.5", "1693785700,3,0,-179.5"]
    got = {r["mmsi"]: r for r in _annotated(spark, lines).filter(~F.col("is_gap_end")).collect()}
    assert got["1"]["distance_m"] == pytest.approx(111125.113, abs=1e-3)
    assert got["1"]["bearing_deg"] == pytest.approx(0.0, abs=1e-9)
    assert got["2"]["bearing_deg"] == pytest.approx(270.0)
    assert got["3"]["distance_m"] == pytest.approx(111125.113, abs=1e-3)
    assert got["3"]["bearing_deg"] == pytest.approx(90.0)
    assert got["1"]["speed_kmh"] == pytest.approx(got["1"]["distance_m"] / 100 * 3.6, rel=1e-12)


def test_sessions_split_only_beyond_the_gap(spark):
    g = 135 * 60
    lines = [f"{1693785600},1,54,4", f"{1693785600 + g},1,54,4",
             f"{1693785600 + 2 * g + 1},1,54,4", f"{1693785600 + 3 * g + 2},1,54,4"]
    rows = sorted(_annotated(spark, lines).collect(), key=lambda r: r["ts_ms"])
    assert [r["is_gap_end"] for r in rows] == [True, False, True, True]
    assert [r["is_gap_start"] for r in rows] == [False, True, False, False]


def test_zero_second_legs(spark):
    lines = ["1693785600,1,54,4", "1693785610,1,54,4", "1693785610,1,54,4.001",
             "1693785620,1,54,4.001"]
    rows = sorted(_annotated(spark, lines).collect(), key=lambda r: r["seq"])
    assert math.isnan(rows[1]["speed_kmh"]) is False and rows[1]["speed_kmh"] == 0.0
    assert rows[1]["is_pause"]
    assert math.isinf(rows[2]["speed_kmh"]) and rows[2]["is_noisy"]
    assert not rows[2]["is_pause"]


def test_made_up_first_velocity_and_wrapped_bearing(spark):
    # Second report heading east (bearing 90): classic rules call it noise, the opt-in does not.
    lines = ["1693785600,1,54,4", "1693785660,1,54,4.001", "1693785720,1,54,4.002"]
    classic = {r["seq"]: r for r in _annotated(spark, lines).collect()}
    assert classic[1]["is_noisy"]
    skip = {r["seq"]: r for r in _annotated(spark, lines,
                                            th=Thresholds(skip_first_delta=True)).collect()}
    assert not skip[1]["is_noisy"] and not skip[1]["is_turn"]
    # North (bearing ~0) then slightly west of north (~359.9): unwrapped it is a jump.
    lines = ["1693785600,1,54,4", "1693785660,1,54.001,4", "1693785720,1,54.002,3.99999"]
    assert {r["seq"]: r for r in _annotated(spark, lines).collect()}[2]["is_noisy"]
    wrapped = {r["seq"]: r for r in _annotated(spark, lines,
                                               th=Thresholds(wrap_bearing=True)).collect()}
    assert not wrapped[2]["is_noisy"]


def test_slices_of_a_busy_vessel_hold_alike_many_reports(spark):
    rng = random.Random(3)
    # Most reports lie within a minute; broken clocks send a few from all over time.
    times = [10**12 + rng.randrange(60_000) for _ in range(3000)] + [rng.randrange(10**15) for _ in range(200)] + [0] * 20
    rows = [("busy", t, i) for i, t in enumerate(times)] + [("calm", t, i) for i, t in enumerate(times[:90])]
    reports = spark.createDataFrame(rows, "mmsi string, ts_ms long, seq long")
    layout = Layout(hot_key_rows=400)
    split = with_vessel_buckets(reports, plan_vessel_buckets(spark, reports, layout))
    sizes = {(r.mmsi, r["_vbucket"]): r["count"] for r in split.groupBy("mmsi", "_vbucket").count().collect()}
    assert sizes.pop(("calm", 0)) == 90
    assert len(sizes) > 25 and max(sizes.values()) <= layout.hot_key_rows / 2
    order = [r["_vbucket"] for r in split.where("mmsi = 'busy'").orderBy("ts_ms").collect()]
    assert order == sorted(order)


def test_landed_line_endings(spark):
    bodies = {"/a.csv": "x\ny\r\nz\rw\n", "/b.csv": "", "/c.csv": "\n", "/d.csv": "p\n\nq",
              "/e.csv": "﻿h\r\n"}
    files = spark.createDataFrame([(p, T0, len(b.encode()), b) for p, b in bodies.items()],
                                  LANDING_SCHEMA)
    got = sorted((r.path, r.line_no, r.line) for r in L.landed_lines(files).collect())
    assert got == [("/a.csv", 1, "x"), ("/a.csv", 2, "y"), ("/a.csv", 3, "z"), ("/a.csv", 4, "w"),
                   ("/c.csv", 1, ""), ("/d.csv", 1, "p"), ("/d.csv", 2, ""), ("/d.csv", 3, "q"),
                   ("/e.csv", 1, "﻿h")]


def test_duplicate_files(spark):
    rows = [("/r/1.csv", T0, 1, "a"), ("/r/1.redelivered.csv", T0 + dt.timedelta(1), 1, "a"),
            ("/r/2.csv", T0, 0, ""), ("/r/3.csv", T0 + dt.timedelta(2), 0, ""),
            ("/r/4.csv", T0, 2, "a ")]
    got = sorted((r.path, r.original_path) for r in
                 L.duplicate_files(spark.createDataFrame(rows, LANDING_SCHEMA)).collect())
    assert got == [("/r/1.redelivered.csv", "/r/1.csv"), ("/r/3.csv", "/r/2.csv")]


def test_java_double_text():
    cases = {0.0: "0.0", 1e-4: "1.0E-4", 2.5e7: "2.5E7", 32.004: "32.004", 1e23: "1.0E23",
             0.001: "0.001", 1e7: "1.0E7", 9999999.0: "9999999.0", float("nan"): "NaN",
             float("inf"): "Infinity", 123.5: "123.5"}
    for v, want in cases.items():
        assert java_double_text(v) == want


def test_ordinary_numbers_are_written_without_decimal_arithmetic(monkeypatch):
    monkeypatch.setitem(java_double_text.__globals__, "Decimal", None)
    for v, want in {0.001: "0.001", -32.004: "-32.004", 9999999.0: "9999999.0", 120.0: "120.0"}.items():
        assert java_double_text(v) == want


def _as_run_brute(sessions, within=20_000):
    order = sorted(sessions, key=lambda s: (s[2], s[0]))
    out = []
    for i, s in enumerate(order):
        if not s[4]:
            continue
        if s[3] >= 3:
            c3 = s[2]
        elif i + 1 < len(order):
            c3 = order[i + 1][2]
        else:
            continue
        for j in order[:i + 1]:
            if c3 - j[2] < within:
                out.append((j[0], j[1], s[0], s[1]))
    return sorted(out)
