"""Approximate views stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vesseltrack.plans import feed, trajectories


def test_hourly_distinct_vessels_within_five_percent(spark, small_dir):
    exact = {r["hour"]: (r["n_reports"], r["n_vessels"])
             for r in feed.hourly_active_vessels(spark, small_dir).collect()}
    approx = {r["hour"]: (r["n_reports"], r["n_vessels"])
              for r in feed.hourly_active_vessels_approx(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for hour, (n, v) in exact.items():
        assert approx[hour][0] == n
        assert abs(approx[hour][1] - v) <= 0.05 * v


def test_speed_quantiles_rank_within_one_percent(spark, small_dir):
    clean = trajectories.annotate_trajectories(spark, small_dir)
    speeds = {}
    for r in (clean.filter(~F.col("is_gap_end") & ~F.isnan("speed_kmh"))
              .select("mmsi", "speed_kmh").collect()):
        speeds.setdefault(r["mmsi"], []).append(r["speed_kmh"])
    got = {r["mmsi"]: r for r in trajectories.speed_quantiles_approx(spark, small_dir).collect()}
    assert got.keys() == speeds.keys()
    for mmsi, vals in speeds.items():
        vals.sort()
        n = len(vals)
        assert got[mmsi]["n_speeds"] == n
        for q, col in ((0.5, "p50_kmh"), (0.9, "p90_kmh")):
            exact_rank = next(i for i, v in enumerate(vals, 1) if i >= q * n)
            value = got[mmsi][col]
            assert value in vals
            ranks = [i for i, v in enumerate(vals, 1) if v == value]
            assert min(abs(r - exact_rank) for r in ranks) <= math.ceil(0.01 * n)
