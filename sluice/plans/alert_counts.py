"""Alert counts over the readings topic: per key, per window of event time, with lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.operators.counting import count_key_windows, count_per_key, count_windows, window_key_text
from sluice.operators.ordered import running_count
from sluice.operators.timing import (DAY_MS, DEFAULT_GRACE_MS, DEFAULT_WINDOW_MS, epoch_ms,
                                     stream_times, tumbling_start_ms, within_grace)
from sluice.plans.common import counted_alert, decoded_readings, timed_readings
from sluice.sources.topics import distinct_records

HOUR_MS = 3_600_000


def alert_counts_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Total alerts per station key; null keys are not counted, empty and padded keys are their own."""
    df = decoded_readings(spark, base).filter(
        F.col("is_valid") & rules.is_alert(F.col("deep_num")) & F.col("key").isNotNull())
    return count_per_key(distinct_records(df.select("topic", "partition", "offset", "key")))


def counted_alerts(spark: SparkSession, base: str, columns=("key",)) -> DataFrame:
    """Alerts that key-windowed counts take: valid, below threshold, keyed, with an event time."""
    df = timed_readings(spark, base, ["key", "deep_num", "is_valid", *columns])
    return df.filter(counted_alert())


def tumbling_alert_counts(spark: SparkSession, base: str, size_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Alerts per station key per tumbling window of event time (default 5 s), whole topic at once."""
    return count_key_windows(counted_alerts(spark, base), "event_time", size_ms)


def hopping_alert_counts(spark: SparkSession, base: str, size_ms: int = DEFAULT_WINDOW_MS,
                         advance_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Alerts per station key in windows of ``size_ms`` starting every ``advance_ms`` of event
    time (``0 < advance <= size``); an alert counts in every window holding it.  The defaults
    (5 s every 5 s) give tumbling windows."""
    return count_key_windows(counted_alerts(spark, base), "event_time", size_ms, advance_ms)


def daily_hopping_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per station key in 1-day windows starting every 6 hours of event time."""
    return hopping_alert_counts(spark, base, size_ms=DAY_MS, advance_ms=6 * HOUR_MS)


def burst_windows(counts: DataFrame, multiple: float = 3) -> DataFrame:
    """Rows of ``counts(key, window_start, window_end, cnt)`` whose ``cnt`` is more than
    ``multiple`` times ``median_cnt``, the exact median over all windows of the key.

    The median is read off the number of windows per key and count, so the windows
    of a busy key are never sorted together.  A median is at least 1, which rules out
    most windows before they are joined with it.
    """
    by_count = Window.partitionBy("key").orderBy("cnt")
    levels = (counts.groupBy("key", "cnt").agg(F.count(F.lit(1)).alias("windows"))
              .withColumn("up_to", F.sum("windows").over(by_count)))
    total = F.sum("windows").over(Window.partitionBy("key"))
    levels = levels.withColumn("total", total)
    lower = F.min(F.when(2 * F.col("up_to") >= F.col("total"), F.col("cnt")))
    upper = F.min(F.when(2 * F.col("up_to") > F.col("total"), F.col("cnt")))
    medians = levels.groupBy("key").agg(((lower + upper) / 2).alias("median_cnt"))
    return (counts.filter(F.col("cnt") > multiple).join(medians, "key")
            .filter(F.col("cnt") > multiple * F.col("median_cnt"))
            .select("key", "window_start", "window_end", "cnt", "median_cnt"))


def alert_burst_windows(spark: SparkSession, base: str, multiple: float = 3) -> DataFrame:
    """Windows of 5 seconds in which a station has far more alerts than it usually has."""
    return burst_windows(tumbling_alert_counts(spark, base), multiple)


def window_key_texts(spark: SparkSession, base: str) -> DataFrame:
    """Tumbling alert counts with the windowed key flattened to ``[key@startMs/endMs]``."""
    counts = tumbling_alert_counts(spark, base)
    return counts.select(window_key_text(F.col("key"), F.col("window_start"),
                                         F.col("window_end")).alias("window_key"), "cnt")


def device_window_counts(spark: SparkSession, base: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Alerts re-keyed by device (macId as written), counted per hourly window of event time."""
    df = timed_readings(spark, base, ["mac_id", "deep_num", "is_valid"])
    df = df.filter(F.col("is_valid") & rules.is_alert(F.col("deep_num"))
                   & F.col("mac_id").isNotNull() & F.col("event_time").isNotNull())
    return count_windows(df.withColumnRenamed("mac_id", "key"), ["key"], "event_time", size_ms)


def graced_alerts(spark: SparkSession, base: str, size_ms: int = DEFAULT_WINDOW_MS,
                  grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Counted alerts with ``stream_time`` and ``kept`` (window still open under the grace rule)."""
    df = timed_readings(spark, base, ["key", "deep_num", "is_valid"])
    df = stream_times(df, counted_alert()).filter(counted_alert())
    return df.withColumn("kept", within_grace(F.col("event_time"), F.col("stream_time"),
                                              size_ms, grace_ms))


def late_record_drop(spark: SparkSession, base: str) -> DataFrame:
    """Alerts that still count under the grace rule for 5-second windows."""
    return graced_alerts(spark, base).filter("kept").select("partition", "offset", "key", "event_time")


def late_record_report(spark: SparkSession, base: str, size_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Alerts dropped as too late, with the window they missed and the stream time that closed it."""
    df = graced_alerts(spark, base, size_ms).filter(~F.col("kept"))
    return df.select("partition", "offset", "key", "event_time",
                     F.timestamp_millis(tumbling_start_ms(F.col("event_time"), size_ms)).alias("window_start"),
                     "stream_time",
                     (epoch_ms(F.col("stream_time")) - epoch_ms(F.col("event_time"))).alias("lateness_ms"))


def alert_counts_with_grace(spark: SparkSession, base: str, size_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Kept alerts per station key per 5-second window of record time, over the whole topic at
    once (the batch form of the fused readings-to-counts stream)."""
    kept = graced_alerts(spark, base, size_ms).filter("kept")
    return count_key_windows(kept, "event_time", size_ms)


def per_record_running_counts(spark: SparkSession, base: str, size_ms: int = DAY_MS) -> DataFrame:
    """Replay of the count change stream: the running total of each alert's key and daily window
    right after it, in (event time, partition, offset) order.

    A hot key's day is split into minutes; each task ranks one minute and the
    earlier minutes contribute their counts through a small prefix table.
    """
    df = counted_alerts(spark, base)
    df = df.withColumn("window_start", F.timestamp_millis(tumbling_start_ms(F.col("event_time"), size_ms)))
    minute = F.floor(F.unix_micros("event_time") / F.lit(60_000_000)).cast("long")
    ranked = running_count(df, "cnt", group_cols=["key", "window_start"],
                           order_cols=["event_time", "partition", "offset"], sub_bucket=minute)
    return ranked.select("partition", "offset", "key", "window_start", "cnt")


def alert_window_counts(readings: DataFrame, size_ms: int = DEFAULT_WINDOW_MS,
                        threshold=rules.DEFAULT_THRESHOLD) -> DataFrame:
    """The minimum alerting slice over an envelope DataFrame: decode each row's reading,
    keep alerts with a key and a record time, count them per key and tumbling window.

    Every row counts (no position dedup) and record times are taken as given.
    """
    from sluice.functions.codec import with_reading
    df = with_reading(readings).filter(
        F.col("is_valid") & rules.is_alert(F.col("deep_num"), threshold) & F.col("key").isNotNull())
    return count_key_windows(df, "timestamp", size_ms)
