"""The classifier in batch: validate readings, classify them and route assessments to topics.

The ``*_rows`` functions return the rows the classifier appends to each topic
for a whole topic dump at once (the streaming job is
:func:`sluice.streaming.jobs.start_classifier`); :func:`run_routing` performs
the batch writes (topic folders as key plus JSON value, and a quarantine
folder for records that would stop the classifier).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.functions.codec import encode_assessment
from sluice.plans.common import decoded_readings, distinct_readings, messages, with_event_time
from sluice.plans.readings import validation_failures
from sluice.sources.topics import write_topic

_FIELDS = ["key", "mac_id", "facility_name", "deep_num", "is_valid"]


def classified(spark: SparkSession, base: str, threshold=rules.DEFAULT_THRESHOLD) -> DataFrame:
    """Valid readings that have an event time, with ``is_warn`` and the status message."""
    raw = messages(spark, base)
    df = with_event_time(decoded_readings(spark, base, raw=raw), _FIELDS, raw)
    df = df.filter(F.col("is_valid") & F.col("event_time").isNotNull())
    warn = rules.is_alert(F.col("deep_num"), threshold)
    return (df.withColumn("is_warn", warn)
              .withColumn("warn_message", rules.warn_message(F.col("key"), F.col("is_warn"))))


def _assessment_rows(df: DataFrame, keep_nulls: bool) -> DataFrame:
    value = encode_assessment(F.col("mac_id"), F.col("facility_name"), F.col("deep_num"),
                              F.col("is_warn"), F.col("warn_message"), keep_nulls=keep_nulls)
    return df.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                     "key", value.alias("value"), F.col("event_time").alias("timestamp"),
                     "mac_id", "facility_name", "deep_num", "is_warn", "warn_message")


def alert_topic_rows(spark: SparkSession, base: str) -> DataFrame:
    """The classifier job: alerts of valid, timed readings with their five-field JSON assessment."""
    return _assessment_rows(classified(spark, base).filter("is_warn"), keep_nulls=True)


def safe_topic_rows(spark: SparkSession, base: str) -> DataFrame:
    """The dormant second route: safe readings with their assessment JSON, null fields omitted."""
    return _assessment_rows(classified(spark, base).filter(~F.col("is_warn")), keep_nulls=False)


def routed_topic_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every valid, timed reading routed to exactly one topic: alerts to the standard topic,
    safe readings to the second."""
    df = classified(spark, base)
    return df.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                     rules.route_topic(F.col("is_warn")).alias("topic"), "key", "is_warn", "warn_message",
                     F.col("event_time").alias("timestamp"))


def legacy_route_job(spark: SparkSession, base: str) -> DataFrame:
    """The older routing build: alerts to the second topic with the keyless message, safe readings
    to the standard topic, stamped with the wall clock of processing."""
    df = distinct_readings(spark, base, _FIELDS).filter("is_valid")
    warn = rules.is_alert(F.col("deep_num"))
    return df.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                     rules.route_topic(warn, alert_topic=rules.SECOND_TOPIC,
                                       safe_topic=rules.ALERT_TOPIC).alias("topic"),
                     "key", warn.alias("is_warn"), rules.legacy_warn_message(warn).alias("warn_message"),
                     F.current_timestamp().alias("timestamp"), "mac_id", "facility_name", "deep_num")


def readings_table_rows(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings table rows: one per position of a valid reading, with its event time."""
    raw = messages(spark, base)
    df = with_event_time(decoded_readings(spark, base, raw=raw), _FIELDS, raw).filter("is_valid")
    return df.select("topic", "partition", "offset", "key", "mac_id", "facility_name", "deep_num",
                     "timestamp", "event_time")


def run_routing(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write routed assessments to one folder per topic and failing records to a quarantine folder.

    Layout: ``<out>/topics/topic=<name>/`` holds key, JSON value and source
    position; ``<out>/quarantine/`` holds the failing records with a reason.
    """
    rows = classified(spark, base)
    topic = rules.route_topic(F.col("is_warn"))
    value = encode_assessment(F.col("mac_id"), F.col("facility_name"), F.col("deep_num"),
                              F.col("is_warn"), F.col("warn_message"))
    write_topic(rows.select(topic.alias("topic"), "key", value.alias("value"),
                            F.col("event_time").alias("timestamp"),
                            F.col("partition").alias("source_partition"),
                            F.col("offset").alias("source_offset")),
                f"{out}/topics", mode="overwrite", partition_by=["topic"])
    write_quarantine(spark, base, f"{out}/quarantine")
    return {"topics": f"{out}/topics", "quarantine": f"{out}/quarantine"}


def write_quarantine(spark: SparkSession, base: str, path: str) -> None:
    """Write every record that would stop the classifier, with its position and reason."""
    failures = validation_failures(spark, base).select("topic", "partition", "offset", "key", "value",
                                                       "timestamp", "reason")
    failures.write.mode("overwrite").parquet(path)
