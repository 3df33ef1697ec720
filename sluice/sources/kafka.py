"""Kafka topics as envelope DataFrames (needs the spark-sql-kafka connector on the classpath).

The readers return the same envelope columns as the file-topic readers
(``key, value, topic, partition, offset, timestamp``, key and value decoded as
UTF-8 text), so every operator and job runs unchanged on a live broker.  The
writer sends ``key`` and ``value`` columns; with a ``topic`` column each row
goes to its own topic, which is how routed assessments reach both topics.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE = [F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            "topic", "partition", "offset", "timestamp"]


class ConnectorMissing(RuntimeError):
    """Raised when the Kafka data source is not on the classpath."""


def _guard(action):
    try:
        return action()
    except AnalysisException as err:
        if "kafka" in str(err).lower() and ("data source" in str(err).lower() or "DATA_SOURCE_NOT_FOUND" in str(err)):
            raise ConnectorMissing("the Kafka connector (spark-sql-kafka) is not on the classpath; "
                                   "add it with --packages or use the file-topic readers") from err
        raise


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A whole topic as a batch envelope table, from ``starting`` (earliest offsets by default)."""
    return _guard(lambda: spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", starting).load().select(*ENVELOPE))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as a stream.  ``starting`` applies to the first start only ("earliest" or
    "latest"); afterwards the query's checkpoint holds the offsets it resumes from."""
    def build():
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic).option("startingOffsets", starting))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*ENVELOPE)
    return _guard(build)


def write_kafka(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Append key plus value rows to ``topic`` (or to each row's ``topic`` column)."""
    cols = ["key", "value"] + (["topic"] if topic is None else [])
    writer = df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    _guard(lambda: writer.save())
