"""Queries whose output depends on the clock or on micro-batch timing, checked by their laws,
and the count and position tables on hand-built rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.plans import alert_counts, live, readings
from sluice.streaming.store import CountStore
from sluice.streaming.tables import PositionTable

T0 = datetime(2024, 6, 1, tzinfo=timezone.utc)
COUNTS = "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, cnt BIGINT"


def _totals(df):
    return {(r.key, r.window_start): r.cnt for r in df.collect()}


def test_watermark_counts_never_exceed_exact_counts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    streamed = _totals(live.watermark_window_counts(spark, base))
    exact = alert_counts.counted_alerts(spark, base).filter(F.col("timestamp") == F.col("event_time"))
    exact = _totals(alert_counts.count_key_windows(exact, "event_time", 5000))
    assert streamed and all(cnt <= exact.get(k, 0) for k, cnt in streamed.items())


def test_count_store_latest_total_wins_and_compaction_expires(spark, scratch):
    store = CountStore(f"{scratch}/store")
    def w(seconds):
        return T0 + timedelta(seconds=seconds)
    store.upsert(spark.createDataFrame([("a", w(0), w(5), 1), ("b", w(0), w(5), 4)], COUNTS), 0)
    store.upsert(spark.createDataFrame([("a", w(0), w(5), 3)], COUNTS), 1)
    assert _totals(store.read(spark)) == {("a", w(0).replace(tzinfo=None)): 3, ("b", w(0).replace(tzinfo=None)): 4}
    store.upsert(spark.createDataFrame([("c", w(90_000), w(90_005), 2)], COUNTS), 2)
    store.compact(spark, upto=2, retention_ms=86_400_000, stream_time=w(90_004))
    assert set(_totals(store.read(spark))) == {("c", w(90_000).replace(tzinfo=None))}
    store.upsert(spark.createDataFrame([("c", w(90_000), w(90_005), 5)], COUNTS), 3)
    assert _totals(store.read(spark)) == {("c", w(90_000).replace(tzinfo=None)): 5}


def test_compaction_leaves_later_batches_to_be_added(spark, scratch):
    store = CountStore(f"{scratch}/sum", combine="sum")
    for batch_id, count in enumerate([1, 2, 3]):
        store.upsert(spark.createDataFrame([("a", T0, T0 + timedelta(seconds=5), count)], COUNTS), batch_id)
    store.compact(spark, upto=1)
    assert list(_totals(store.read(spark)).values()) == [6]
    store.compact(spark)
    store.compact(spark)
    assert list(_totals(store.read(spark)).values()) == [6]


def test_totals_after_an_expiry_are_read(spark, scratch):
    store = CountStore(f"{scratch}/latest")
    store.upsert(spark.createDataFrame([("a", T0, T0 + timedelta(seconds=5), 1)], COUNTS), 0)
    for _ in range(2):
        store.compact(spark, retention_ms=86_400_000, stream_time=T0 + timedelta(seconds=5))
    store.upsert(spark.createDataFrame([("a", T0, T0 + timedelta(seconds=5), 7)], COUNTS), 1)
    assert list(_totals(store.read(spark)).values()) == [7]


def test_wall_clock_counts_read_a_table_of_several_files(spark, data_dir, scratch):
    table = spark.read.parquet(f"{data_dir}/sf0.001/facility_assessments.parquet")
    table.repartition(3).write.parquet(f"{scratch}/facility_assessments.parquet")
    one, several = (live.wall_clock_alert_counts(spark, base).agg(F.sum("cnt")).first()[0]
                    for base in (f"{data_dir}/sf0.001", scratch))
    assert one == several > 0


def test_streamed_repair_equals_batch_in_another_time_zone(spark, data_dir):
    base, zone = f"{data_dir}/sf0.001", spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        streamed, batch = (
            {tuple(r) for r in df.select("partition", "offset", F.unix_micros("repaired_time")).collect()}
            for df in (live.streaming_timestamp_repair(spark, base), readings.timestamp_repair(spark, base))
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert streamed == batch


def test_summed_store_adds_batches_and_reruns_replace(spark, scratch):
    store = CountStore(f"{scratch}/sum", combine="sum")
    batch = spark.createDataFrame([("a", T0, T0 + timedelta(seconds=5), 2)], COUNTS)
    store.upsert(batch, 0)
    store.upsert(batch, 1)
    store.upsert(batch, 1)
    assert list(_totals(store.read(spark)).values()) == [4]


def test_position_table_inserts_only_new_positions(spark, scratch):
    table = PositionTable(f"{scratch}/table")
    schema = "topic STRING, `partition` INT, `offset` BIGINT, key STRING"
    first = spark.createDataFrame([("t", 0, 1, "a"), ("t", 0, 2, "b"), ("t", 0, 2, "b")], schema)
    second = spark.createDataFrame([("t", 0, 2, "b"), ("t", 0, 3, "c")], schema)
    table.merge(spark, first, 0)
    table.merge(spark, second, 1)
    table.merge(spark, second, 1)
    rows = sorted((r.offset, r.key) for r in table.read(spark).collect())
    assert rows == [(1, "a"), (2, "b"), (3, "c")]


def test_legacy_route_puts_each_valid_reading_in_one_topic(spark, data_dir):
    from sluice.plans import jobs, readings
    base = f"{data_dir}/sf0.01"
    routed = jobs.route_legacy(spark, base)
    valid = readings.threshold_classify(spark, base)
    assert routed.count() == valid.count()
    joined = routed.join(valid, (routed["source_partition"] == valid["partition"])
                         & (routed["source_offset"] == valid["offset"]))
    alert, topic, message = valid["is_warn"], routed["topic"], routed["warn_message"]
    wrong = joined.filter(
        (alert & ((topic != rules.SECOND_TOPIC) | (message != rules.LEGACY_ALERT_MESSAGE)))
        | (~alert & ((topic != rules.ALERT_TOPIC) | (message != rules.SAFE_MESSAGE))))
    assert joined.count() == valid.count() and wrong.count() == 0
