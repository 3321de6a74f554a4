"""Publishing records to the transaction topic.

Records are unkeyed JSON values. The Kafka sink is Spark's own connector; any
file format works as a stand-in topic (one folder per topic) where no broker is
reachable. A failed send fails the Spark job, so no record is silently skipped,
and nothing here logs record content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def publish_records(
    records: DataFrame,
    topic: str,
    *,
    sink_format: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
) -> None:
    """Send the `value` column of `records` to `topic`, one message per row, no key.

    For Kafka pass `kafka.bootstrap.servers` (and any producer settings) in
    `options`. For a file sink, `path` is the topic root and each call appends.
    """
    values = records.select("value")
    opts = dict(options or {})
    if sink_format == "kafka":
        values.write.format("kafka").option("topic", topic).options(**opts).save()
        return
    if path is None:
        raise ValueError("a file topic needs a path")
    values.write.mode("append").format(sink_format).options(**opts).save(os.path.join(path, topic))


def read_topic(spark: SparkSession, topic: str, *, path: str, source_format: str = "json") -> DataFrame:
    """Messages of a file-backed topic."""
    return spark.read.schema("value string").format(source_format).load(os.path.join(path, topic))
