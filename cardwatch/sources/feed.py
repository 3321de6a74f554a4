"""The transaction feed: topic records landed in the lake, decoded to source fields.

A landed record carries its topic coordinates (`feed_partition`, `feed_offset`),
the broker time `published_at`, the `lake_path` of the file it landed in, and
`value`, one JSON object of source header to text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch import schema

FEED_SCHEMA = T.StructType([
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("lake_path", T.StringType()),
    T.StructField("value", T.StringType()),
])

CORRUPT = "_corrupt_record"

# Every source header as text, plus a slot that receives undecodable values.
RECORD_SCHEMA = T.StructType(
    [T.StructField(h, T.StringType()) for h in schema.SOURCE_HEADERS]
    + [T.StructField(CORRUPT, T.StringType())]
)

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_value(value: Column) -> Column:
    """The record struct of a JSON value; unknown keys are ignored, numbers become text."""
    return F.from_json(value, RECORD_SCHEMA, _JSON_OPTIONS)


def decode_feed_records(feed: DataFrame) -> DataFrame:
    """One row per landed record: its feed metadata and the 52 source fields as text.

    Every record is kept, repeats included. A field absent from the JSON object is
    NULL; a NULL value, or one that is not a JSON object (truncated text, an array,
    a bare scalar), gives NULL in every field.
    """
    meta = [c for c in schema.FEED_METADATA if c in feed.columns]
    parsed = feed.select(*meta, parsed_fields(F.col("value")))
    corrupt = F.col(CORRUPT)
    fields = [F.when(corrupt.isNull(), F.col(f"`{h}`")).alias(h) for h in schema.SOURCE_HEADERS]
    return parsed.select(*meta, *fields)


def parsed_fields(value: Column) -> Column:
    """A generator giving the record's fields (and the corrupt-record slot) as
    columns, one output row per input row.

    A generator rather than a projection because Catalyst neither inlines it
    into later expressions nor pushes filters on its outputs beneath it: each
    value is parsed exactly once, after any redistribution of the raw rows,
    even when a query filters on decoded fields.
    """
    return F.inline(F.array(parse_value(value)))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed records stored as Parquet."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file: the file stream source lists folders or
    globs, not a bare file path."""
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    source_format: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed as a streaming DataFrame with the landed-record columns.

    `source_format="kafka"` reads the topic itself (the Kafka connector must be on
    the classpath; pass `subscribe` and `kafka.bootstrap.servers` in `options`);
    any file format reads landed records from a folder as new files appear.
    """
    opts = dict(options or {})
    if source_format == "kafka":
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("partition").alias("feed_partition"),
            F.col("offset").alias("feed_offset"),
            F.col("timestamp").alias("published_at"),
            F.lit(None).cast("string").alias("lake_path"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(FEED_SCHEMA).format(source_format).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
