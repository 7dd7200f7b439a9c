"""Delivery jobs: tables that a rerun replaces, alert sinks, folder watch, topic messages, rolling text."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from vesseltrack.plans import deliver, export, feed, landing, trajectories
from vesseltrack.sinks.versions import latest_version, publish, published
from vesseltrack.sources.tables import read_feed

# A feed made up for these tests: seven vessels, each showing one rule of the 2-minute sessions.
LINES = """1614960000.0,A,54.000000,10.000000
1614960000.0,A,54.000000,10.000000
1614960005.0,A,54.000005,10.000000
1614960010.0,A,54.000405,10.000000
1614961000.0,B,55.000000,11.000000
1614961010.0,B,55.000000,11.001000
1614961020.0,B,55.000000,11.002000
1614962000.0,C,56.000000,12.000000
1614962010.0,C,56.000500,12.000050
1614962020.0,C,56.001000,12.000000
1614963000.0,D,57.000000,13.000000
1614963000.0,E,58.000000,14.000000
1614963000.0,D,57.000000,13.000000
1614963000.9,E,58.000100,14.000000
1614964000.0,F,59.000000,15.000000
1614964120.0,F,59.005000,15.000000
1614964241.0,F,59.010000,15.000000
1614965000.0,G,60.000000,16.000000
1614965060.0,G,60.000010,16.000000
1614965120.0,G,60.003010,16.000000
1614965180.0,G,60.006010,16.000000""".split("\n")


def write_feed(spark, folder, lines) -> str:
    rows = [(0, i, line) for i, line in enumerate(lines)]
    x = spark.createDataFrame(rows, "part int, seq long, line string").withColumn("arrival_ts", F.timestamp_seconds("seq"))
    x.select("part", "seq", "arrival_ts", "line").write.parquet(f"{folder}/ais_feed.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    return write_feed(spark, tmp_path_factory.mktemp("hand"), LINES)


def test_rules_on_the_made_up_feed(spark, hand_dir):
    clean = trajectories.alert_clean_points(spark, hand_dir).collect()
    assert len(clean) == 17 and {r.mmsi for r in clean} == set("ABCDEFG")
    flags = {r.seq: [n for n in ("gap_end", "gap_start", "pause", "speed_change", "turn") if r[f"is_{n}"]] for r in clean}
    assert flags == {0: ["gap_end"], 2: ["pause"], 3: ["gap_start", "speed_change"], 4: ["gap_end"], 6: ["gap_start"],
                     7: ["gap_end"], 8: ["speed_change"], 10: ["gap_end"], 11: ["gap_end"], 12: ["gap_start"], 14: ["gap_end"],
                     15: ["gap_start", "speed_change"], 16: ["gap_end"], 17: ["gap_end"], 18: ["pause"], 19: ["speed_change"], 20: ["gap_start"]}
    assert [r.mmsi for r in trajectories.long_term_stop_alerts(spark, hand_dir).collect()] == ["A"]
    assert sorted(r.hit_mmsi for r in trajectories.long_term_stop_alerts_as_run(spark, hand_dir).collect()) == ["A", "G"]
    assert sorted(r.mmsi for r in trajectories.pause_onsets(spark, hand_dir).collect()) == ["A", "G"]


def test_whole_rendered_line(spark, hand_dir):
    text = {r.seq: r.text for r in export.export_rendered_events(spark, hand_dir).collect()}
    assert text[0] == ("AISEvent{time=2021-03-05 16:00:00.0, mmsi='A', isGapStart=false, isGapEnd=true, isPause=false, "
                       "isSpeedChange=false, isTurn=false, (speed: 0.0, angle: 0.0)}")


def test_stopped_run_leaves_the_earlier_version(spark, tmp_path):
    root = str(tmp_path / "t")
    with pytest.raises(ValueError):
        published(spark, root, "a")
    publish(spark, root, a=spark.range(3), b=spark.range(1))
    fails = spark.range(5).select(F.raise_error(F.lit("stopped on purpose")).cast("int").alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(spark, root, a=spark.range(9), b=fails)
    assert latest_version(spark, root)[0] == 1 and published(spark, root, "a").count() == 3


def test_strict_parsing_stops_at_a_bad_line(spark, hand_dir, tmp_path):
    assert feed.parse_reports(spark, hand_dir, strict=True).count() == len(LINES)
    bad = write_feed(spark, tmp_path / "bad", [*LINES, "no report"])
    with pytest.raises(Exception, match="unparseable record 0 21"):
        feed.parse_reports(spark, bad, strict=True).collect()


def test_text_rolls_by_time_and_size(spark, hand_dir, tmp_path):
    out = str(tmp_path / "text")
    export.write_rendered_events(spark, hand_dir, out, every_minutes=30, max_bytes=500)
    want = export.export_rendered_events(spark, hand_dir).join(read_feed(spark, hand_dir), ["part", "seq"]).orderBy(F.split("line", ",")[0], "seq")
    files = {}
    for path in glob.glob(f"{out}/*/*/*.txt"):
        period, chunk = (p.split("=")[1] for p in path.split("/")[-3:-1])
        assert (period, int(chunk)) not in files
        files[period, int(chunk)] = open(path, encoding="utf-8").read()
    assert {p for p, _ in files} == {"2021-03-05T16-00", "2021-03-05T16-30", "2021-03-05T17-00"}
    for text in files.values():
        assert len(text.encode()) - len(text.splitlines()[-1]) - 1 < 500
    assert "".join(files[k] for k in sorted(files)).splitlines() == [r.text for r in want.collect()]


def test_replay_files_keep_their_order(spark, small_dir, tmp_path):
    replay = landing.replay_files_in_time_order(spark, small_dir)
    deliver.write_replay_files(replay, str(tmp_path / "replay"), max_records_per_file=100)
    lines = [line for f in sorted(glob.glob(f"{tmp_path}/replay/*.txt")) for line in open(f, encoding="utf-8", newline="\n").read().split("\n")[:-1]]
    assert lines == [r.line for r in replay.orderBy("position").collect()]
