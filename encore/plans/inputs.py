"""Reading input tables from a folder and finding a folder for written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.checkpoints import shared_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def listen_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_events")


def staged_events(spark: SparkSession, root: str) -> DataFrame:
    """listen_events without the delivery file: the staging_events columns."""
    return listen_events(spark, root).drop("log_file")


def song_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalog")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for the tables one job writes."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/encore/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
