"""What happened at the stations over time: incidents, silences and how many were in alert at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.operators.ordered import running_flags, with_previous
from sluice.operators.timing import DAY_MS
from sluice.plans.common import timed_readings

ORDER = ["event_time", "partition", "offset"]


def hour_of_event() -> Column:
    """A station's readings are put in order for each hour on its own."""
    return F.floor(F.unix_micros("event_time") / F.lit(3_600_000_000)).cast("long")


def keyed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings that have a station key and an event time."""
    readings = timed_readings(spark, base, ["key", "deep_num", "is_valid"])
    return readings.where("is_valid and key is not null and event_time is not null").select("key", "deep_num", *ORDER)


def incidents(readings: DataFrame, threshold=rules.DEFAULT_THRESHOLD) -> DataFrame:
    """Each unbroken run of alerts of a station, from its first alert to the next safe reading.

    ``readings`` has ``key, deep_num, event_time, partition, offset``.  A run is known by how
    many safe readings its station had before, so it may reach over any number of hours,
    and a busy station is reduced on many tasks.
    """
    alert = rules.is_alert(F.col("deep_num"), threshold)
    runs = running_flags(readings, ~alert, "safe_before", group_cols=["key"], order_cols=ORDER, sub_bucket=hour_of_event())
    found = runs.groupBy("key", "safe_before").agg(
        F.min(F.when(alert, F.struct(*ORDER))).alias("first"),
        F.max(F.when(alert, F.col("event_time"))).alias("last_alert_at"),
        F.max(F.when(~alert, F.col("event_time"))).alias("recovered_at"),
        F.count(F.when(alert, 1)).alias("alerts"),
        F.min(F.when(alert, F.col("deep_num"))).alias("lowest_level"))
    return found.where("alerts > 0").select(
        "key", F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        F.col("first.event_time").alias("started_at"), "last_alert_at", "recovered_at", "alerts", "lowest_level")


def alert_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Alerts as incidents: each station's runs of alerts with start, lowest level and recovery."""
    return incidents(keyed_readings(spark, base))


def silences(readings: DataFrame, limit_ms: int = DAY_MS, threshold=rules.DEFAULT_THRESHOLD) -> DataFrame:
    """Each stretch longer than ``limit_ms`` without a reading of a station, up to the end of the data."""
    before = with_previous(readings, ["event_time", "deep_num"], partition_cols=["key"], order_cols=ORDER, bucket_col=hour_of_event())
    between = before.select("key", F.col("previous_event_time").alias("silent_from"), F.col("event_time").alias("silent_to"),
                            F.col("event_time").alias("until"), F.col("previous_deep_num").alias("last_level"))
    last = readings.groupBy("key").agg(F.max(F.struct(*ORDER, "deep_num")).alias("r"))
    end = readings.agg(F.max("event_time")).scalar()
    since = last.select("key", F.col("r.event_time").alias("silent_from"), F.lit(None).cast("timestamp").alias("silent_to"),
                        end.alias("until"), "r.deep_num")
    length = F.unix_millis("until") - F.unix_millis("silent_from")
    return (between.union(since).withColumn("silent_ms", length).where(F.col("silent_ms") > limit_ms)
            .select("key", "silent_from", "silent_to", "silent_ms", "last_level",
                    rules.is_alert(F.col("last_level"), threshold).alias("in_alert")))


def station_silences(spark: SparkSession, base: str) -> DataFrame:
    """When stations fell silent for more than a day: a dead gauge raises no alert."""
    return silences(keyed_readings(spark, base))


def in_alert_per_hour(readings: DataFrame, threshold=rules.DEFAULT_THRESHOLD) -> DataFrame:
    """How many stations were known and in alert in each UTC hour, from the first reading's to the last's.

    A station is in alert from a reading below the threshold until just before its next one
    that isn't.  Of readings at the same time the one with the greatest partition, then
    offset, counts.  Only changes of a station's state are put in order, hour by hour; one
    row for each hour carries the level on.
    """
    hour = hour_of_event()
    newest = readings.groupBy("key", "event_time").agg(F.max(F.struct("partition", "offset", "deep_num")).alias("r"))
    states = newest.select("key", "event_time", rules.is_alert(F.col("r.deep_num"), threshold).cast("long").alias("state"))
    before = with_previous(states, ["state"], partition_cols=["key"], order_cols=["event_time"], bucket_col=hour)
    step = F.col("state") - F.coalesce("previous_state", F.lit(0))
    known = F.col("previous_state").isNull().cast("long")
    ends = readings.agg(F.min(hour).alias("low"), F.max(hour).alias("high")).where("low is not null")
    starts = ends.select(F.explode(F.sequence("low", "high")).alias("hour"))
    # Each hour gets a step of nothing at its start, so that what it takes over counts there.
    steps = before.select("event_time", step.alias("step"), known.alias("known")).where("step <> 0 or known > 0").unionAll(
        starts.select(F.timestamp_seconds(F.col("hour") * 3600), F.lit(0).cast("long"), F.lit(0).cast("long")))
    moments = steps.groupBy(hour.alias("hour"), "event_time").agg(F.sum("step").alias("step"), F.sum("known").alias("known"))
    level = F.sum("step").over(Window.partitionBy("hour").orderBy("event_time"))
    hours = moments.withColumn("level", level).groupBy("hour").agg(
        F.max("level").alias("highest"), F.sum("step").alias("change"), F.sum("known").alias("new"))
    upto = Window.orderBy("hour")
    at_end = F.sum("change").over(upto)
    return hours.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), F.sum("new").over(upto).alias("stations"),
                        (at_end - F.col("change") + F.col("highest")).alias("peak"), at_end.alias("at_end"))


def stations_in_alert(spark: SparkSession, base: str) -> DataFrame:
    """How widespread an emergency was: per hour, the most stations in alert at the same moment."""
    return in_alert_per_hour(keyed_readings(spark, base))
