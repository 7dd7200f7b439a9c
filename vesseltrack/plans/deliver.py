"""Jobs that deliver results: tables of clean points, alerts, text files and topic messages.

Sinks are functions of ``(rows, batch_id)`` from :mod:`vesseltrack.sinks.writers`. Streaming and
batch jobs take the same ones, several at once if need be.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vesseltrack.operators.landed import landed_lines, topic_messages
from vesseltrack.operators.parse import rejected_lines
from vesseltrack.operators.repeats import drop_consecutive_repeats
from vesseltrack.plans.common import clean_feed
from vesseltrack.plans.trajectories import long_term_stop_alerts
from vesseltrack.sinks.versions import publish, published
from vesseltrack.sinks.writers import fan_out
from vesseltrack.sources.tables import read_feed
from vesseltrack.streaming.sources import landing_folder_stream

Sink = Callable[[DataFrame, int], None]


def write_trajectories(spark: SparkSession, base_dir: str, out_dir: str, *sinks: Sink) -> int:
    """Main batch job: clean annotated points and the quarantine of lines that do not parse, as
    tables ``points`` and ``quarantine`` under ``out_dir``. Returns the version written.

    A rerun replaces both tables at once; read them with
    :func:`vesseltrack.sinks.versions.published`. The points then go to ``sinks``, for example the
    console."""
    rejects = rejected_lines(drop_consecutive_repeats(read_feed(spark, base_dir)))
    version = publish(spark, out_dir, points=clean_feed(spark, base_dir), quarantine=rejects)
    for sink in sinks:
        sink(published(spark, out_dir, "points"), version)
    return version


def send_stop_alerts(spark: SparkSession, base_dir: str, *sinks: Sink, run_id: int = 0) -> None:
    """Find all stop alerts once and hand them to every sink: console, text files or a topic."""
    fan_out(*sinks)(long_term_stop_alerts(spark, base_dir), run_id)


def _watch(rows: DataFrame, sinks: tuple[Sink, ...], checkpoint: str, every: str | None) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(fan_out(*sinks)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def ingest_folder(spark: SparkSession, folder: str, checkpoint: str, *sinks: Sink,
                  every: str | None = None) -> StreamingQuery:
    """Numbered lines of the text files in ``folder``, each file once, also across restarts.

    Takes what is there and stops, or with ``every`` (such as ``"10 seconds"``) keeps watching
    for new files. A batch repeated after a failure has the same id and rows."""
    return _watch(landed_lines(landing_folder_stream(spark, folder)), sinks, checkpoint, every)


def publish_folder(spark: SparkSession, folder: str, checkpoint: str, *sinks: Sink,
                   every: str | None = None) -> StreamingQuery:
    """Each line of the text files in ``folder`` as one message keyed by vessel id, for a
    :func:`vesseltrack.sinks.writers.topic_writer`; once or continuously as in :func:`ingest_folder`."""
    return _watch(topic_messages(landed_lines(landing_folder_stream(spark, folder))), sinks, checkpoint, every)


def write_replay_files(replay: DataFrame, out_dir: str, max_records_per_file: int = 1_000_000) -> None:
    """Write the lines of :func:`vesseltrack.plans.landing.replay_files_in_time_order` to text
    files that give the replay order when read in the order of their names."""
    (replay.orderBy("position").select(F.col("line").alias("value"))
     .write.option("maxRecordsPerFile", max_records_per_file).text(out_dir))
