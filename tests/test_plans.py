"""How much work the plans of ordered steps hold, on feeds with and without split vessels."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import functions as F
from vesseltrack.operators.neighbours import _outermost, fill_forward, running_max_before, with_neighbours
from vesseltrack.operators.repeats import mark_repeats
from vesseltrack.operators.summaries import synopsis_error
from vesseltrack.plans import trajectories
from vesseltrack.schemas import FLAG_COLUMNS

# The virtual machine runs longer methods, in bytes, step by step and never compiles them.
LONGEST_COMPILED = 8000


def test_annotation_is_made_of_methods_that_get_compiled(spark, small_dir, capsys):
    spark.catalog.clearCache()  # points kept by another test would stand in for the steps looked at here
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        trajectories.annotate_trajectories(spark, small_dir).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < LONGEST_COMPILED


def test_repeats_across_long_offset_ranges_look_at_their_ends_alone(spark):
    # Made-up lines; offsets 0 to 1,999,999 lie in two ranges, and one record has lost its partition.
    offsets = [*range(0, 1_000_000, 10_000), 999_999, 1_000_000, *range(1_000_001, 2_000_000, 10_000)]
    rows = [(0, n, "a" if n in (999_999, 1_000_000) else str(n)) for n in offsets] + [(1, 5, "a"), (None, 1_000_000, "a")]
    feed = spark.createDataFrame(rows, "part int, seq long, line string")
    assert [tuple(r) for r in mark_repeats(feed).where("is_repeat").collect()] == [(0, 1_000_000, "a", True)]
    ends = _outermost(feed.where("part = 0").withColumn("range", F.floor(F.col("seq") / 1_000_000)), ["part", "range"], "seq")
    assert sorted(r.seq for r in ends.collect()) == [0, 999_999, 1_000_000, 1_990_001]


def test_neighbours_across_empty_and_unsplit_buckets(spark):
    # Key "s" is split into buckets 1, 2 and 5, the last value of "v" lies two buckets back.
    rows = [("s", 1, 1, 10), ("s", 1, 2, 7), ("s", 2, 3, None), ("s", 5, 4, None), ("s", 5, 5, 3), ("u", 0, 1, 4), ("u", 0, 2, None)]
    df = spark.createDataFrame(rows, "k string, b long, t long, v long")
    x = with_neighbours(df, ["k"], "b", ["t"], ["t"], back=2, ahead=1)
    x = with_neighbours(x, ["k"], "b", ["t"], ["t"], back=1, ahead=1, prefix="one")
    x = fill_forward(x, ["k"], "b", ["t"], F.col("v"), "filled")
    x = running_max_before(x, ["k"], "b", ["t"], "v", "most")
    got = x.orderBy("k", "t").select("nb_prev2.t", "nb_prev1.t", "nb_next1.t", "one_prev1.t", "one_next1.t", "filled", "most").collect()
    assert [tuple(r) for r in got] == [
        (None, None, 2, None, 2, 10, None), (None, 1, 3, 1, 3, 7, 10), (1, 2, 4, 2, 4, 7, 10), (2, 3, 5, 3, 5, 7, 10),
        (3, 4, None, 4, None, 3, 10), (None, None, 2, None, 2, 4, None), (None, 1, None, 1, None, 4, 4)]


def test_filling_both_ways_moves_rows_once(spark, capsys):
    # The next value of the first row lies two buckets ahead; key "u" is not split.
    rows = [("s", 1, 1, None), ("s", 2, 2, None), ("s", 5, 3, 7), ("s", 5, 4, 8), ("s", 6, 5, None), ("u", 0, 1, None), ("u", 0, 2, 4)]
    df = spark.createDataFrame(rows, "k string, b long, t long, v long").persist()
    once = fill_forward(df, ["k"], "b", ["t"], F.col("v"), "before")
    both = fill_forward(once, ["k"], "b", ["t"], F.col("v"), "after", backward=True)
    got = both.orderBy("k", "t").select("before", "after").collect()
    assert [tuple(r) for r in got] == [(None, 7), (None, 7), (7, 7), (8, 8), (8, None), (None, 4), (4, 4)]
    # Points redrawn from both sides are not shuffled again once they know the kept point before them.
    points = "mmsi string, session_start timestamp, ts_ms long, part int, seq long, lat double, lon double, _vbucket long, " + ", ".join(
        f"{c} boolean" for c in FLAG_COLUMNS)
    capsys.readouterr()
    synopsis_error(spark.createDataFrame([], points).repartition(2)).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not [cols for cols in moved if "_ff_in" in cols or "_before" in cols]
