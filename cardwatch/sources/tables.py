"""Parquet tables of a data folder, one `<name>.parquet` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's cores when the scan yields fewer
    partitions than that (a few large row groups), before CPU-heavy per-row work
    such as JSON or CSV parsing. A large input already has more splits than
    cores and is left as it is, with no extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
