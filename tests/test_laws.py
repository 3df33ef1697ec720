"""Laws that tie the queries together, on the dirty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators.counting import count_key_windows
from sluice.plans import alert_counts, readings, routing


def test_window_counts_add_up_to_the_keyed_alerts(spark, data_dir):
    base = f"{data_dir}/odd"
    counted = alert_counts.counted_alerts(spark, base).count()
    tumbling = alert_counts.tumbling_alert_counts(spark, base).agg(F.sum("cnt")).first()[0]
    hopping = alert_counts.daily_hopping_alert_counts(spark, base).agg(F.sum("cnt")).first()[0]
    assert tumbling == counted and hopping == 4 * counted


def test_running_count_reaches_the_daily_total(spark, data_dir):
    base = f"{data_dir}/odd"
    running = (alert_counts.per_record_running_counts(spark, base)
               .groupBy("key", "window_start").agg(F.max("cnt").alias("cnt"), F.count(F.lit(1)).alias("n")))
    assert running.filter(F.col("cnt") != F.col("n")).count() == 0
    daily = count_key_windows(alert_counts.counted_alerts(spark, base), "event_time", 86_400_000)
    joined = running.join(daily.withColumnRenamed("cnt", "total"), ["key", "window_start"])
    assert joined.count() == daily.count() and joined.filter(F.col("cnt") != F.col("total")).count() == 0


def test_routes_partition_the_valid_readings(spark, data_dir):
    base = f"{data_dir}/odd"
    routed = routing.routed_topic_rows(spark, base)
    valid_timed = readings.validation_failures(spark, base)
    total = readings.reading_topic_read(spark, base).count()
    assert routed.count() + valid_timed.count() == total
    assert routed.select("source_partition", "source_offset").distinct().count() == routed.count()


def test_sweep_is_monotone_in_the_threshold(spark, data_dir):
    rows = readings.threshold_sweep(spark, f"{data_dir}/odd", thresholds=["100", "500", "520.123", "540", "900"])
    alerts = [r.alerts for r in sorted(rows.collect(), key=lambda r: r.threshold)]
    assert alerts == sorted(alerts)


def test_hopping_defaults_are_tumbling_windows(spark, data_dir):
    base = f"{data_dir}/odd"
    hop = alert_counts.hopping_alert_counts(spark, base)
    tumble = alert_counts.tumbling_alert_counts(spark, base)
    assert sorted(map(tuple, hop.collect())) == sorted(map(tuple, tumble.collect()))
