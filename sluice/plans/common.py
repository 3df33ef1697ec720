"""Shared stages of the queries: decoded readings, distinct records, event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.functions.codec import with_assessment, with_reading
from sluice.operators.ordered import cluster_positions
from sluice.operators.timing import repair_times
from sluice.sources.topics import (distinct_records, read_commits, read_consumed, read_topic,
                                   table_path)

MESSAGES = "facility_messages"
ASSESSMENTS = "facility_assessments"
CONSUMED = "consumed_records"
COMMITS = "offset_commits"

READING_COLUMNS = ["topic", "partition", "offset", "key", "timestamp",
                   "mac_id", "facility_name", "deep_num", "is_valid", "reason"]
ASSESSMENT_COLUMNS = ["topic", "partition", "offset", "key", "timestamp", "mac_id",
                      "facility_name", "deep_num", "is_warn", "warn_message", "is_valid", "is_object"]


def messages(spark: SparkSession, base: str) -> DataFrame:
    """The readings topic dump (envelope columns)."""
    return read_topic(spark, table_path(base, MESSAGES))


def assessments(spark: SparkSession, base: str, topics=None) -> DataFrame:
    """The assessment topics dump, optionally restricted to some topics."""
    return read_topic(spark, table_path(base, ASSESSMENTS), topics)


def consumed(spark: SparkSession, base: str, group_id=None, topic=None) -> DataFrame:
    """The consumption log, optionally for one group and topic (filters reach the scan)."""
    return read_consumed(spark, table_path(base, CONSUMED), group_id, topic)


def commits(spark: SparkSession, base: str) -> DataFrame:
    """The committed-offset log of the consumer groups."""
    return read_commits(spark, table_path(base, COMMITS))


def decoded_readings(spark: SparkSession, base: str, keep_value: bool = False,
                     raw: DataFrame | None = None) -> DataFrame:
    """Readings records with decoded columns, one row per input row (repeats kept).

    Decoding runs before any shuffle, so only typed columns travel; the raw
    ``value`` is dropped unless ``keep_value``.  ``raw`` reuses an already
    opened readings topic.
    """
    cols = READING_COLUMNS + (["value"] if keep_value else [])
    return with_reading(raw if raw is not None else messages(spark, base)).select(*cols)


def distinct_readings(spark: SparkSession, base: str, columns: list[str] | None = None,
                      keep_value: bool = False) -> DataFrame:
    """Decoded readings, one row per record position, restricted to ``columns``."""
    df = decoded_readings(spark, base, keep_value)
    if columns:
        df = df.select(*dict.fromkeys(["topic", "partition", "offset", *columns]))
    return distinct_records(df)


def valid_readings(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Distinct valid readings; decoding and the validity filter run before the shuffle."""
    df = decoded_readings(spark, base).filter("is_valid")
    return distinct_records(df.select(*dict.fromkeys(["topic", "partition", "offset", *columns])))


def with_event_time(df: DataFrame, columns: list[str], raw: DataFrame) -> DataFrame:
    """Distinct records of ``df`` with ``event_time`` (the repaired record time).

    ``df`` must hold every record of its partitions; ``raw`` is the undecoded
    topic it came from, whose positions and times feed the per-range maxima
    without decoding anything.  One shuffle clusters the records by partition
    and offset range; the dedup and the repair's ordered windows share it.
    The range column ``_bkt`` is kept for later ordered steps on that layout.
    """
    cols = list(dict.fromkeys(["topic", "partition", "offset", "timestamp", *columns]))
    positions = raw.select("topic", "partition", "offset", "timestamp")
    return repair_times(cluster_positions(df.select(*cols)), summary_from=positions)


def timed_readings(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Distinct decoded readings of every record with ``event_time`` (repaired time)."""
    raw = messages(spark, base)
    return with_event_time(decoded_readings(spark, base, raw=raw), columns, raw)


def counted_alert(threshold=rules.DEFAULT_THRESHOLD):
    """Condition for an alert that a key-windowed count takes: a valid reading below the
    threshold with a key and an event time."""
    return (F.col("is_valid") & rules.is_alert(F.col("deep_num"), threshold)
            & F.col("key").isNotNull() & F.col("event_time").isNotNull())


def decoded_assessments(spark: SparkSession, base: str, topics=None, partial: bool = False,
                        keep_value: bool = False, raw: DataFrame | None = None) -> DataFrame:
    """Assessment records with decoded payload columns, one row per input row."""
    cols = ASSESSMENT_COLUMNS + (["value"] if keep_value else [])
    source = raw if raw is not None else assessments(spark, base, topics)
    return with_assessment(source, partial=partial).select(*cols)


def distinct_assessments(spark: SparkSession, base: str, topics=None,
                         columns: list[str] | None = None, partial: bool = False) -> DataFrame:
    """Decoded assessment records, one row per position, restricted to ``columns``."""
    df = decoded_assessments(spark, base, topics, partial, keep_value=bool(columns and "value" in columns))
    if columns:
        df = df.select(*dict.fromkeys(["topic", "partition", "offset", *columns]))
    return distinct_records(df)


def first_consumption(spark: SparkSession, base: str, group_id: str | None = None,
                      topic: str | None = None) -> DataFrame:
    """Earliest poll per group and record: ``group_id, topic, partition, offset,
    processing_time, consumed_times``.

    For one group the aggregation is keyed on the record position alone, so it
    comes out partitioned like the deduplicated records it is joined with and
    the join adds no shuffle.
    """
    polls = consumed(spark, base, group_id, topic)
    keys = ["topic", "partition", "offset"] if group_id is not None else ["group_id", "topic", "partition", "offset"]
    out = polls.groupBy(*keys).agg(F.min("consumed_at").alias("processing_time"),
                                   F.count(F.lit(1)).alias("consumed_times"))
    if group_id is not None:
        out = out.select(F.lit(group_id).alias("group_id"), *out.columns)
    return out
