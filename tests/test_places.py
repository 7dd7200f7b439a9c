"""Stop areas, voyages and the synopsis error against plain versions that look at every pair."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from vesseltrack.operators import places
from vesseltrack.operators.components import connected_components
from vesseltrack.operators.feed_checks import valid_positions
from vesseltrack.operators.summaries import synopsis_error
from vesseltrack.plans import trajectories

EVENTS = ("is_gap_end", "is_gap_start", "is_pause", "is_speed_change", "is_turn")


def metres(lat1, lon1, lat2, lon2):
    p1, l1, p2, l2 = map(math.radians, (lat1, lon1, lat2, lon2))
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p2) * math.cos(p1) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6_367_000.0 * math.asin(math.sqrt(a))


def plain_areas(stops):
    """Smallest (part, seq) that links of at most 200 m reach, for every valid stop."""
    stops = [s for s in stops if -90 <= s["lat_mean"] <= 90 and -180 <= s["lon_mean"] <= 180]
    stops.sort(key=lambda s: (s["part"], s["seq"]))
    area = {}
    for first in stops:
        key = (first["part"], first["seq"])
        todo = [] if key in area else [first]
        while todo:
            s = todo.pop()
            area[s["part"], s["seq"]] = key
            todo += [t for t in stops if (t["part"], t["seq"]) not in area
                     and metres(s["lat_mean"], s["lon_mean"], t["lat_mean"], t["lon_mean"]) <= 200]
    return area


def rows(df):
    return [r.asDict() for r in df.collect()]


def stop_frame(spark, positions):
    data = [(0, i, str(i % 3), 60 * i, 60 * i + 30, float(lat), float(lon)) for i, (lat, lon) in enumerate(positions)]
    return (spark.createDataFrame(data, "part int, seq long, mmsi string, s int, e int, lat_mean double, lon_mean double")
            .select("*", F.timestamp_seconds("s").alias("start_ts"), F.timestamp_seconds("e").alias("end_ts")))


def test_components(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(7, 7), (100, 3), (3, 50), (50, 100), (9, 40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 9 for i in range(9, 41)}, 3: 3, 50: 3, 100: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_areas_across_meridian_poles_and_dense_berths(spark):
    metre = 1 / 111_125.0
    made_up = [(10, 180), (10, -180), (10, -179.9995), (90, 0), (90, 120), (89.9999, -60), (-0.0, 0), (0, 0.0), (91, 181)]
    made_up += [(50 + k * 190 * metre, 5) for k in range(12)] + [(60, 5), (60 + 201 * metre, 5)]
    # Two berths of many stops each, whose nearest ones are about 199 m apart, and two that are just too far apart.
    made_up += [(30 + side * (199 + 8) * metre + ((k * 7) % 9 - 4) * metre, 7 + k % 5 * metre) for k in range(60) for side in (0, 1)]
    made_up += [(40 + side * (202 + 8) * metre + ((k * 7) % 9 - 4) * metre, 7 + k % 5 * metre) for k in range(60) for side in (0, 1)]
    stops = stop_frame(spark, made_up)
    want = plain_areas(rows(stops))
    got = places.with_areas(stops)
    assert {(r.part, r.seq): tuple(r.area) for r in got.collect()} == want
    area = {(r.part, r.seq): r for r in places.stop_areas(got).collect()}
    assert set(area) == set(want.values()) and sum(r.n_episodes for r in area.values()) == len(want)
    assert (area[0, 0].n_episodes, area[0, 0].n_vessels, area[0, 0].stopped_s) == (3, 3, 90.0)
    assert places.stop_areas(places.with_areas(stops.limit(0))).count() == 0


def test_near_cubes_meet_once_without_many_copies(spark):
    cubes = sorted({(i * 7 % 23 - 11, i * 5 % 19 - 9, i % 3 - 1) for i in range(300)})
    a, b = (spark.createDataFrame([(c,) for c in cubes], f"{n}_cube struct<x: long, y: long, z: long>") for n in "ab")
    got = sorted((tuple(r.a_cube), tuple(r.b_cube)) for r in places._next_to(a, b).collect())
    assert got == [(c, d) for c in cubes for d in cubes if c < d and all(abs(i - j) <= 2 for i, j in zip(c, d))]
    assert places._with_blocks_in_reach(b, "b_cube").groupBy("b_cube").count().where("count > 8").isEmpty()


def test_areas_of_the_feed(spark, small_dir):
    stops = rows(trajectories.pause_episodes(spark, small_dir))
    want = plain_areas(stops)
    got = {(r.part, r.seq): r for r in trajectories.stop_areas(spark, small_dir).collect()}
    for key in set(want.values()) | set(got):
        own = [s for s in stops if want.get((s["part"], s["seq"])) == key]
        r = got[key]
        assert (r.n_episodes, r.n_vessels) == (len(own), len({s["mmsi"] for s in own}))
        assert r.stopped_s == pytest.approx(sum((s["end_ts"] - s["start_ts"]).total_seconds() for s in own))
        assert (r.lat, r.lon) == pytest.approx([sum(s[c] for s in own) / len(own) for c in ("lat_mean", "lon_mean")])


def plain_voyages(points, stops):
    area, out = plain_areas(stops), []
    for vessel in {s["mmsi"] for s in stops}:
        own = sorted((s for s in stops if s["mmsi"] == vessel and (s["part"], s["seq"]) in area), key=lambda s: (s["start_ts"], s["part"], s["seq"]))
        track = sorted((p for p in points if p["mmsi"] == vessel), key=lambda p: (p["ts_ms"], p["part"], p["seq"]))
        at = {(p["part"], p["seq"]): i for i, p in enumerate(track)}
        for s, t in zip(own, own[1:]):
            a, b = area[s["part"], s["seq"]], area[t["part"], t["seq"]]
            if a != b:
                legs = track[at[s["part"], s["seq"]] + s["n_points"]:at[t["part"], t["seq"]] + 1]
                km = sum(p["distance_m"] for p in legs if not math.isnan(p["distance_m"])) / 1000
                out.append((t["part"], t["seq"], vessel, *a, *b, s["end_ts"], t["start_ts"], km))
    return sorted(out)


def check_synopsis(clean):
    valid = valid_positions(clean)
    sessions, errors = {}, {}
    for p in rows(valid):
        sessions.setdefault((p["mmsi"], p["session_start"]), []).append(p)
    for (vessel, _), own in sessions.items():
        own.sort(key=lambda p: (p["ts_ms"], p["part"], p["seq"]))
        kept = [i for i, p in enumerate(own) if any(p[e] for e in EVENTS)]
        for i, p in enumerate(own if kept else []):
            a = own[max((k for k in kept if k <= i), default=min(kept))]
            b = own[min((k for k in kept if k >= i), default=max(kept))]
            share = (p["ts_ms"] - a["ts_ms"]) / (b["ts_ms"] - a["ts_ms"]) if b["ts_ms"] > a["ts_ms"] else 0
            east = -((a["lon"] - b["lon"] + 180) % 360 - 180)
            m = 0.0 if i in kept else metres(p["lat"], p["lon"], a["lat"] + share * (b["lat"] - a["lat"]), a["lon"] + share * east)
            errors.setdefault(vessel, []).append((m, i in kept))
    got = {r.mmsi: r for r in synopsis_error(valid).collect()}
    assert set(got) == set(errors)
    for vessel, e in errors.items():
        r = got[vessel]
        assert (r.n_points, r.n_kept) == (len(e), sum(k for _, k in e))
        assert r.max_error_m == pytest.approx(max(m for m, _ in e), abs=0.1)
        assert r.rms_error_m == pytest.approx(math.sqrt(sum(m * m for m, _ in e) / len(e)), abs=0.1)
