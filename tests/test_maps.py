"""Positions on a common clock and the traffic map against plain versions."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from vesseltrack.operators.maps import positions_at_instants, traffic_map
from vesseltrack.operators.feed_checks import valid_positions
from vesseltrack.plans import trajectories

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
STEP = 600_000


def plain_positions(points):
    """Per session, go through the instants and look for the points around each."""
    sessions, out = {}, []
    for p in points:
        sessions.setdefault((p["mmsi"], p["session_start"]), []).append(p)
    for key, own in sessions.items():
        own.sort(key=lambda p: (p["ts_ms"], p["part"], p["seq"]))
        for t in range(-(-own[0]["ts_ms"] // STEP) * STEP, own[-1]["ts_ms"] + 1, STEP):
            at = max(i for i, p in enumerate(own) if p["ts_ms"] <= t)
            p = own[at]
            lat, lon = p["lat"], p["lon"]
            if p["ts_ms"] < t:
                q = own[at + 1]
                share = (t - p["ts_ms"]) / (q["ts_ms"] - p["ts_ms"])
                east = (q["lon"] - lon + 180) % 360 - 180
                lat, lon = lat + share * (q["lat"] - lat), lon + share * (180 if east == -180 else east)
                lon += 360 if lon < -180 else -360 if lon > 180 else 0
            out.append((*key, t, lat, lon))
    return out


def same(got, want):
    got = sorted((r.mmsi, r.session_start, int(r.ms), r.lat, r.lon) for r in got.withColumn("ms", F.unix_millis("t")).collect())
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)]
    assert [x for r in got for x in r[3:]] == pytest.approx([x for r in sorted(want) for x in r[3:]], abs=1e-9)


def test_positions_between_points(spark):
    made_up = [(-STEP, 10.0, 179.0), (STEP // 2, 11.0, -179.0), (STEP, 12.0, 5.0), (STEP, 13.0, 6.0), (5 * STEP, 14.0, -174.0), (5 * STEP + 1, 0.0, 0.0)]
    start = EPOCH.replace(tzinfo=None)
    rows = [("a", start, 0, i, t, start + timedelta(milliseconds=t), lat, lon) for i, (t, lat, lon) in enumerate(made_up)]
    rows += [("a", start + timedelta(days=1), 0, 9, 90 * STEP + 7, start, 1.0, 1.0), ("b", start, 0, 0, 3 * STEP, start, 1.0, 180.0)]
    names = "mmsi string, session_start timestamp, part int, seq long, ts_ms long, ts timestamp, lat double, lon double"
    points = spark.createDataFrame(rows, names)
    same(positions_at_instants(points, STEP), plain_positions([r.asDict() for r in points.collect()]))
    assert positions_at_instants(points.limit(0), STEP).count() == 0


def test_positions_of_the_feed(spark, small_dir):
    clean = valid_positions(trajectories.annotate_trajectories(spark, small_dir)).where("ts IS NOT NULL")
    same(trajectories.positions_every_10_minutes(spark, small_dir), plain_positions([r.asDict() for r in clean.collect()]))


def test_traffic_map(spark, small_dir):
    clean = valid_positions(trajectories.annotate_trajectories(spark, small_dir))
    cells = {}
    for r in clean.withColumn("day", F.date_format("ts", "yyyy-MM-dd")).collect():
        cells.setdefault((r.day, math.floor(r.lat / 0.25), math.floor(r.lon / 0.25)), []).append(r)
    want = {k: (len(v), len({r.mmsi for r in v}), sum(r.is_pause for r in v)) for k, v in cells.items()}
    got = trajectories.daily_traffic_map(spark, small_dir).collect()
    assert {(str(r.day), r.cell_y, r.cell_x): tuple(r[3:]) for r in got} == want
    edge = clean.limit(1).withColumn("lat", F.lit(-0.1)).withColumn("lon", F.lit(0.25))
    assert tuple(traffic_map(edge, 0.25).first()[1:3]) == (-1, 1)
