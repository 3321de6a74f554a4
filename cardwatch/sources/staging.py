"""Staging files of the star schema: six folders of headed CSV (or Parquet).

CSV is written and read with the same explicit options so that text survives
the round trip: double quotes are escaped by doubling, NULL is written as `\\N`
and read back as NULL while '' stays '', padding is kept, and quoted line breaks
are read with `multiLine`. Every table is written in parallel (no single-file
coalesce); readers take every file under the folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwatch import schema

CSV_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": "\\N", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quoteAll": "false",
}
CSV_READ_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": "\\N", "emptyValue": "",
    "multiLine": "true", "recursiveFileLookup": "true", "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


# Folder names of versions: version=1, version=2 and so on.
VERSION = "version="


def write_staging(tables: dict[str, DataFrame], base: str, file_format: str = "csv", mode: str = "errorifexists",
                  concurrent: int = 6) -> None:
    """Write each table to `base/<name>`. The writes are independent Spark jobs,
    submitted together so small dimensions run beside the large fact table."""
    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        writer = df.write.mode(mode)
        target = os.path.join(base, name)
        if file_format == "csv":
            writer.options(**CSV_WRITE_OPTIONS).csv(target)
        else:
            writer.format(file_format).save(target)

    with ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        list(pool.map(write, tables.items()))


def replace_staging(tables: dict[str, DataFrame], base: str, file_format: str = "csv") -> str:
    """Write the tables as the next version below `base`; returns that version's folder.

    Readers take the newest version of which every table is complete, so the tables change
    together and a failed run changes nothing. Earlier versions stay until they are deleted.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = os.path.join(base, f"{VERSION}{max(_versions(spark, base), default=0) + 1}")
    write_staging(tables, folder, file_format)
    return folder


def _versions(spark: SparkSession, base: str) -> dict[int, bool]:
    """The versions below `base`, and whether each is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(base).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(path(base)):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(path(base))]
    return {
        int(name.removeprefix(VERSION)): all(
            files.exists(path(f"{base}/{name}/{table}/_SUCCESS")) for table in schema.STAR_TABLES
        )
        for name in names if name.startswith(VERSION)
    }


def current_staging(spark: SparkSession, base: str) -> str:
    """The folder of the newest complete version; `base` itself if it has no versions."""
    complete = [version for version, whole in _versions(spark, base).items() if whole]
    return os.path.join(base, f"{VERSION}{max(complete)}") if complete else base


def read_staging_table(spark: SparkSession, base: str, name: str, file_format: str = "csv") -> DataFrame:
    """One staging table; CSV is read as text in staging column order."""
    target = os.path.join(current_staging(spark, base), name)
    if file_format != "csv":
        return spark.read.format(file_format).load(target)
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in schema.STAR_TABLES[name]])
    return spark.read.schema(text_schema).options(**CSV_READ_OPTIONS).csv(target)


def read_staging(spark: SparkSession, base: str, file_format: str = "csv") -> dict[str, DataFrame]:
    return {name: read_staging_table(spark, base, name, file_format) for name in schema.STAR_TABLES}
