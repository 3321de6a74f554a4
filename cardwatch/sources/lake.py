"""Raw transaction files: JSON lines landed in the lake and labelled CSV history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.sources.feed import CORRUPT, RECORD_SCHEMA

# Folder levels of a landed hour, with the pattern that gives each its value.
HOUR_FOLDERS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH"}

# Five folder levels below the lake root: yyyy/MM/dd/HH/<file>.
HISTORY_GLOB = "*/*/*/*/*"


def read_json_lake(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON records (one object per line) with every source field as text,
    read with an explicit schema (no inference pass). `path` is a folder of new
    records or a glob over the hourly folders, such as `<lake>/*/*/*/*/*`."""
    return spark.read.schema(RECORD_SCHEMA).option("columnNameOfCorruptRecord", "_corrupt_record").json(path)


def read_hourly_lake(spark: SparkSession, lake: str) -> DataFrame:
    """All landed records below the lake's root with `lake_hour` (yyyy/MM/dd/HH), which
    prunes folders when filtered by year, month, day or hour."""
    folders = [T.StructField(name, T.StringType()) for name in HOUR_FOLDERS]
    records = spark.read.schema(T.StructType(RECORD_SCHEMA.fields + folders)).option(
        "columnNameOfCorruptRecord", CORRUPT).json(lake)
    return records.withColumn("lake_hour", F.concat_ws("/", *HOUR_FOLDERS)).drop(CORRUPT)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled history exported as headed CSV, column types inferred; an empty
    cell is missing. Inference reads the files twice: prefer a typed table."""
    return (
        spark.read.options(header="true", inferSchema="true", escape='"', quote='"', multiLine="true")
        .csv(path)
    )
