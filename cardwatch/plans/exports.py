"""Jobs over the producer's CSV exports (`source_csv_lines`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch import session
from cardwatch.sources import csv_export, topic
from cardwatch.sources.tables import read_table, spread

TOPIC = "card-transactions"


def parse_source_csv(spark: SparkSession, base: str) -> DataFrame:
    return csv_export.parse_source_csv(spread(read_table(spark, base, "source_csv_lines")))


def encode_json_records(spark: SparkSession, base: str) -> DataFrame:
    return csv_export.encode_json_records(parse_source_csv(spark, base))


def publish_csv_to_topic(spark: SparkSession, base: str, topic_name: str = TOPIC,
                         sink_format: str = "json", options: dict[str, str] | None = None,
                         topic_root: str | None = None) -> DataFrame:
    """Publish every export record once as an unkeyed JSON value, then return the
    records as written. With `sink_format="kafka"` the records go to the broker
    named in `options`; the default writes a file-backed topic under the shared
    checkpoint folder."""
    return _publish(encode_json_records(spark, base), topic_name, sink_format, options, topic_root)


def publish_csv_files(spark: SparkSession, folder: str, topic_name: str = TOPIC, sink_format: str = "json",
                      options: dict[str, str] | None = None, topic_root: str | None = None) -> DataFrame:
    """Publish every record of the headed CSV files below `folder`, as `publish_csv_to_topic`
    does for stored lines. Returns file_name and value of each message."""
    records = csv_export.encode_json_records(csv_export.parse_source_csv(csv_export.read_csv_lines(spark, folder)))
    return _publish(records, topic_name, sink_format, options, topic_root).select("file_name", "value")


def _publish(records: DataFrame, topic_name: str, sink_format: str, options: dict[str, str] | None,
             topic_root: str | None) -> DataFrame:
    """Send the records' values and return the records as sent."""
    if sink_format == "kafka":
        topic.publish_records(records, topic_name, sink_format="kafka", options=options)
        return records
    spark = records.sparkSession
    root = topic_root or session.run_folder(spark, "topic")
    out = records.select("file_name", "record_no", "value")
    out.write.mode("append").format(sink_format).save(f"{root}/{topic_name}")
    return spark.read.schema("file_name string, record_no bigint, value string").format(sink_format).load(f"{root}/{topic_name}")
