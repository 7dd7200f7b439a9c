"""Result tables that a rerun replaces as a whole.

Each run writes its tables to folders of their own and then adds one record that names them.
Readers take the tables of the newest record, so they see either all tables of a run or none,
and a run stopped half way leaves the earlier result in place. Nothing is overwritten; folders
of old versions can be removed once nobody reads them. One run at a time may publish.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

RECORD_DDL = "version bigint, folder string"


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version, None before the first."""
    try:
        newest = spark.read.schema(RECORD_DDL).parquet(f"{root}/versions").orderBy("version", ascending=False).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return newest and (newest["version"], newest["folder"])


def publish(spark: SparkSession, root: str, **tables: DataFrame) -> int:
    """Write ``tables`` under ``root`` as its next version and return the version's number."""
    last = latest_version(spark, root)
    version = last[0] + 1 if last else 1
    folder = f"data/{version}-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
    spark.createDataFrame([(version, folder)], RECORD_DDL).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest version under ``root``."""
    last = latest_version(spark, root)
    if last is None:
        raise ValueError(f"nothing was published under {root}")
    return spark.read.parquet(f"{root}/{last[1]}/{name}")
