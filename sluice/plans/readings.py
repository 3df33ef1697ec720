"""Queries over the readings topic: decoding, validation, classification, routing, repair."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.functions.codec import NO_TIME, encode_assessment, encode_reading
from sluice.operators.ordered import cluster_positions, running_max
from sluice.operators.timing import epoch_ms, repair_times
from sluice.plans.common import (decoded_readings, distinct_readings, messages, timed_readings,
                                 valid_readings, with_event_time)
from sluice.sources.topics import ENVELOPE_COLUMNS, distinct_records, is_valid_time

DEFAULT_SWEEP = (Decimal("500"), Decimal("520.123"), Decimal("540"))


def reading_topic_read(spark: SparkSession, base: str) -> DataFrame:
    """The whole readings topic from its earliest offset, one row per record, columns as stored."""
    return distinct_records(messages(spark, base).select(*ENVELOPE_COLUMNS))


def reading_decode(spark: SparkSession, base: str) -> DataFrame:
    """Typed reading columns for every record; ``is_valid`` marks the records that are readings."""
    return distinct_readings(spark, base, ["key", "mac_id", "facility_name", "deep_num", "is_valid"]) \
        .select("partition", "offset", "key", "mac_id", "facility_name", "deep_num", "is_valid")


def validation_failures(spark: SparkSession, base: str) -> DataFrame:
    """Every record that would stop the classifier, with its first failing reason.

    Reasons in order: ``null_value``, ``not_object``, ``missing_depth``,
    ``bad_depth`` (decoding) and ``no_time`` (no valid time at or before the
    record in its partition).  The raw value rides along only on the rows that
    can fail, so the repair shuffle stays narrow.
    """
    raw = messages(spark, base)
    df = decoded_readings(spark, base, keep_value=True, raw=raw)
    df = df.withColumn("value", F.when(~F.col("is_valid") | ~is_valid_time(F.col("timestamp")),
                                       F.col("value")))
    timed = with_event_time(df, ["key", "value", "is_valid", "reason"], raw)
    reason = F.coalesce(F.col("reason"), F.when(F.col("event_time").isNull(), F.lit(NO_TIME)))
    return timed.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def reading_validation(spark: SparkSession, base: str) -> DataFrame:
    """Records that are not valid readings or have no event time, with the first reason."""
    return validation_failures(spark, base).select("partition", "offset", "key", "value", "reason")


def validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Failing records per topic, partition and reason, with their offset range."""
    return (validation_failures(spark, base)
            .groupBy("topic", "partition", "reason")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def threshold_classify(spark: SparkSession, base: str,
                       threshold=rules.DEFAULT_THRESHOLD) -> DataFrame:
    """Each valid reading with ``is_warn = deep_num < threshold`` (exact decimals)."""
    df = valid_readings(spark, base, ["deep_num"])
    return df.select("partition", "offset", "deep_num",
                     rules.is_alert(F.col("deep_num"), threshold).alias("is_warn"))


def _assessed(spark, base, threshold=rules.DEFAULT_THRESHOLD):
    df = valid_readings(spark, base, ["key", "mac_id", "facility_name", "deep_num"])
    warn = rules.is_alert(F.col("deep_num"), threshold)
    return df.withColumn("is_warn", warn).withColumn(
        "warn_message", rules.warn_message(F.col("key"), F.col("is_warn")))


def assessment_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Each valid reading as an assessment: its fields plus alert flag and status message."""
    return _assessed(spark, base).select("partition", "offset", "key", "mac_id", "facility_name",
                                         "deep_num", "is_warn", "warn_message")


def _alerts(spark, base, columns):
    df = decoded_readings(spark, base).filter(
        F.col("is_valid") & rules.is_alert(F.col("deep_num")))
    return distinct_records(df.select(*dict.fromkeys(["topic", "partition", "offset", *columns])))


def alert_filter(spark: SparkSession, base: str) -> DataFrame:
    """Only the alerts among the valid readings, null keys included."""
    df = _alerts(spark, base, ["key", "deep_num"])
    return df.select("partition", "offset", "key", "deep_num",
                     rules.warn_message(F.col("key"), F.lit(True)).alias("warn_message"))


def status_route(spark: SparkSession, base: str) -> DataFrame:
    """The one output topic of each valid reading: alerts to the standard topic, safe to the second."""
    df = valid_readings(spark, base, ["key", "deep_num"])
    return df.select("partition", "offset", "key",
                     rules.route_topic(rules.is_alert(F.col("deep_num"))).alias("topic"))


def device_rekey(spark: SparkSession, base: str) -> DataFrame:
    """Alerts keyed by the reporting device (macId) instead of the station; message unchanged."""
    df = _alerts(spark, base, ["key", "mac_id"])
    return df.select("partition", "offset", F.col("mac_id").alias("key"),
                     F.col("key").alias("station_key"),
                     rules.warn_message(F.col("key"), F.lit(True)).alias("warn_message"))


def assessment_encode(spark: SparkSession, base: str) -> DataFrame:
    """Assessments of every valid reading as five-field JSON, null fields written as null."""
    df = _assessed(spark, base)
    return df.select("partition", "offset", "key",
                     encode_assessment(F.col("mac_id"), F.col("facility_name"), F.col("deep_num"),
                                       F.col("is_warn"), F.col("warn_message")).alias("value"))


def readings_republish(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings re-encoded as key plus JSON (non-null deepNum, facilityName, macId only)."""
    df = valid_readings(spark, base, ["key", "timestamp", "mac_id", "facility_name", "deep_num"])
    return df.select(F.col("partition").alias("source_partition"),
                     F.col("offset").alias("source_offset"), "key",
                     encode_reading(F.col("deep_num"), F.col("facility_name"),
                                    F.col("mac_id")).alias("value"),
                     "timestamp")


def threshold_sweep(spark: SparkSession, base: str, thresholds=DEFAULT_SWEEP) -> DataFrame:
    """Valid readings and how many would alert under each candidate threshold, in one pass."""
    df = valid_readings(spark, base, ["deep_num"])
    levels = [Decimal(str(t)) for t in thresholds]
    aggs = [F.count(F.lit(1)).alias("readings")] + [
        F.count(F.when(rules.is_alert(F.col("deep_num"), t), 1)).alias(f"a{i}")
        for i, t in enumerate(levels)]
    totals = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(rules.threshold_literal(t).alias("threshold"),
                                        F.col(f"a{i}").alias("alerts"))
                               for i, t in enumerate(levels)])).alias("r")
    return totals.select("readings", rows).select("r.threshold", "readings", "r.alerts")


def daily_alert_share(spark: SparkSession, base: str) -> DataFrame:
    """Per station key and UTC day of event time: valid readings, alerts and their share."""
    df = timed_readings(spark, base, ["key", "deep_num", "is_valid"])
    df = df.filter(F.col("is_valid") & F.col("key").isNotNull() & F.col("event_time").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    counts = (df.groupBy("key", day.alias("day"))
                .agg(F.count(F.lit(1)).alias("readings"),
                     F.count(F.when(rules.is_alert(F.col("deep_num")), 1)).alias("alerts")))
    return counts.withColumn("alert_share", F.col("alerts") / F.col("readings"))


def station_device_map(spark: SparkSession, base: str) -> DataFrame:
    """Devices reporting under each station key, with reading count and first/last event time."""
    df = timed_readings(spark, base, ["key", "mac_id", "is_valid"])
    df = df.filter(F.col("is_valid") & F.col("key").isNotNull() & F.col("mac_id").isNotNull())
    return (df.groupBy("key", "mac_id")
              .agg(F.count(F.lit(1)).alias("readings"), F.min("event_time").alias("first_seen"),
                   F.max("event_time").alias("last_seen")))


def timestamp_repair(spark: SparkSession, base: str) -> DataFrame:
    """Each record's time, with invalid times replaced by the greatest earlier valid time."""
    df = messages(spark, base).select("topic", "partition", "offset", "timestamp")
    repaired = repair_times(cluster_positions(df), out="repaired_time", summary_from=df)
    return repaired.select("partition", "offset", "timestamp", "repaired_time")


def partition_stream_time(spark: SparkSession, base: str) -> DataFrame:
    """Per readings partition: stream time reached, invalid times and out-of-order arrivals."""
    raw = messages(spark, base).select("topic", "partition", "offset", "timestamp")
    valid = is_valid_time(F.col("timestamp"))
    df = running_max(cluster_positions(raw), F.when(valid, F.col("timestamp")), "_prior",
                     summary_from=raw)
    delay = epoch_ms(F.col("_prior")) - epoch_ms(F.col("timestamp"))
    late = valid & (F.col("timestamp") < F.col("_prior"))
    return (df.groupBy("topic", "partition")
              .agg(F.max(F.when(valid, F.col("timestamp"))).alias("stream_time"),
                   F.count(F.when(~valid, 1)).alias("invalid_records"),
                   F.count(F.when(late, 1)).alias("out_of_order"),
                   F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("long").alias("max_delay_ms")))


def quarantine_reason_trend(spark: SparkSession, base: str) -> DataFrame:
    """Failing readings per hour of event time and reason, to see when a producer started
    sending bad payloads.  Records without any event time fall under a null hour."""
    hour_us = 3_600_000_000
    hour = F.timestamp_micros(F.floor(F.unix_micros("event_time") / F.lit(hour_us)).cast("long") * F.lit(hour_us))
    return (validation_failures(spark, base)
            .groupBy(hour.alias("hour"), "reason")
            .agg(F.count(F.lit(1)).alias("records")))
