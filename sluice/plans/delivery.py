"""How well readings and assessments got through: classifier lag, lost alerts, standstills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.operators.ordered import running_max
from sluice.plans.common import assessments, consumed, valid_readings
from sluice.sources.topics import POSITION, distinct_records, is_valid_time, read_polls, table_path

CLASSIFIER_POLLS = "classifier_polls"
HOUR_MS = 3_600_000
DAY_US = 86_400_000_000


def _alerts(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    return valid_readings(spark, base, ["deep_num", *columns]).where(rules.is_alert(F.col("deep_num")))


def _polls(spark: SparkSession, base: str) -> DataFrame:
    return read_polls(spark, table_path(base, CLASSIFIER_POLLS)).where(F.col("group_id") == rules.CLASSIFIER_GROUP)


def classifier_lag_by_poll_time(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """How long alerts took from their record time until their assessment was surely on the alert
    topic, per hour in which they were polled.

    Percentiles come from a mergeable sketch; their ranks are off by about 1/accuracy.
    """
    first = F.min(F.when(F.col("flushed_at").isNotNull(), F.struct("flushed_at", "consumed_at")))
    confirmed = _polls(spark, base).groupBy(*POSITION).agg(first.alias("p")).where("p is not null")
    alerts = _alerts(spark, base, ["timestamp"]).where(is_valid_time(F.col("timestamp")))
    flushed, polled = F.unix_millis("p.flushed_at"), F.unix_millis("p.consumed_at")
    lag = alerts.join(confirmed, POSITION).select(
        F.timestamp_millis(F.floor(polled / HOUR_MS) * HOUR_MS).alias("hour"),
        (flushed - F.unix_millis("timestamp")).alias("lag"), (flushed - polled).alias("work"))
    found = lag.groupBy("hour").agg(F.count("*").alias("alerts"), F.max("lag").alias("max_lag_ms"), F.max("work").alias("max_work_ms"),
                                    F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return found.select("hour", "alerts", "max_lag_ms", "max_work_ms",
                        *[F.col("q")[i].alias(name) for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))])


def lost_or_repeated_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts whose assessment never surely reached the alert topic, or reached it more than once."""
    polls = _polls(spark, base).dropDuplicates().groupBy(*POSITION).agg(
        F.count("*").alias("polls"), F.count("flushed_at").alias("confirmed"))
    found = _alerts(spark, base, ["key"]).join(polls, POSITION, "left").fillna(0, ["polls", "confirmed"])
    outcome = F.when(F.col("polls") == 0, "never_polled").when(F.col("confirmed") == 0, "unconfirmed").otherwise("repeated")
    return found.where("confirmed <> 1").select("partition", "offset", "key", "polls", "confirmed", outcome.alias("outcome"))


def stalls(waits: DataFrame, group_cols: list[str]) -> DataFrame:
    """Waits (``start`` and ``end`` in microseconds) that overlap or touch, put together.

    A wait opens a new stretch if all that began before it have ended.  That and the start of
    the stretch are running maxima over days, so no partition is put in order by one task.
    """
    reach = running_max(waits, F.col("end"), "reached", partition_cols=group_cols, order_col="start", bucket=DAY_US)
    opens = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    runs = running_max(reach, F.when(opens, F.col("start")), "opened", partition_cols=group_cols, order_col="start",
                       bucket=DAY_US, inclusive=True)
    return runs.groupBy(*group_cols, "opened").agg(F.max("end").alias("end"), F.count("*").alias("records"),
                                                   F.max(F.col("end") - F.col("start")).alias("longest"))


def counting_stalls(spark: SparkSession, base: str, limit_ms: int = 60_000) -> DataFrame:
    """Stretches in which records of the assessment topics waited too long for a counting group."""
    times = distinct_records(assessments(spark, base).select(*POSITION, "timestamp")).where(is_valid_time(F.col("timestamp")))
    polls = consumed(spark, base).groupBy("group_id", *POSITION).agg(F.min("consumed_at").alias("polled"))
    waits = times.join(polls, POSITION).select("group_id", "topic", "partition", F.unix_micros("timestamp").alias("start"),
                                               F.unix_micros("polled").alias("end"))
    found = stalls(waits.where(F.col("end") - F.col("start") > limit_ms * 1000), ["group_id", "topic", "partition"])
    return found.select("group_id", "topic", "partition", F.timestamp_micros("opened").alias("stalled_from"),
                        F.timestamp_micros("end").alias("stalled_to"), "records",
                        F.floor(F.col("longest") / 1000).alias("longest_wait_ms"))
