"""Readers for the stored inputs: a folder holding ``<name>.parquet`` tables.

Each reader applies an explicit schema, so nothing is inferred and column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vesseltrack.schemas import FEED_SCHEMA, LANDING_SCHEMA, SENSOR_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan yields fewer partitions than there are
    task slots (a single large unsplittable file, for example). Many-file tables scan in
    parallel already and are returned unchanged; the check only plans the scan."""
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return spread(spark, reader.parquet(table_path(base_dir, name)))


def read_feed(spark: SparkSession, base_dir: str, name: str = "ais_feed") -> DataFrame:
    """Position topic as stored: ``part int, seq bigint, arrival_ts timestamp, line string``."""
    return read_table(spark, base_dir, name, FEED_SCHEMA)


def read_sensor_feed(spark: SparkSession, base_dir: str, name: str = "sensor_feed") -> DataFrame:
    return read_table(spark, base_dir, name, SENSOR_SCHEMA)


def read_landing_files(spark: SparkSession, base_dir: str,
                       name: str = "landing_files") -> DataFrame:
    """Landed files as rows ``path, modified_ts, size_bytes, body``."""
    return read_table(spark, base_dir, name, LANDING_SCHEMA)
