"""Topic sources and sinks: declared schema, latest-offset start positions, publishing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.plans.readings import readings_republish
from sluice.sources.topics import (ENVELOPE_SCHEMA, publish, read_topic, read_topic_latest_stream,
                                   saved_positions)
from sluice.streaming.jobs import run_until_idle

T = datetime(2024, 6, 1, tzinfo=timezone.utc)


def _records(spark, offsets, partition=0):
    # Made-up alert records for the test.
    rows = [("k", '{"deepNum":1}', rules.ALERT_TOPIC, partition, o, T) for o in offsets]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_read_topic_declares_schema_and_filters_topic(spark, scratch):
    _records(spark, range(5)).write.parquet(f"{scratch}/t")
    df = read_topic(spark, f"{scratch}/t", rules.ALERT_TOPIC)
    assert [f.name for f in df.schema.fields] == ["key", "value", "topic", "partition", "offset", "timestamp"]
    assert df.count() == 5
    assert read_topic(spark, f"{scratch}/t", rules.SECOND_TOPIC).count() == 0


def test_latest_start_positions_are_saved_once(spark, scratch):
    first = spark.createDataFrame([(rules.ALERT_TOPIC, 0, 3)], "topic STRING, `partition` INT, start_offset BIGINT")
    later = spark.createDataFrame([(rules.ALERT_TOPIC, 0, 9)], "topic STRING, `partition` INT, start_offset BIGINT")
    assert saved_positions(spark, first, f"{scratch}/ckpt").first().start_offset == 3
    assert saved_positions(spark, later, f"{scratch}/ckpt").first().start_offset == 3


def test_latest_reader_skips_backlog_across_restart(spark, scratch):
    src, ckpt, out = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/out"
    _records(spark, range(0, 5)).write.mode("append").parquet(src)
    _records(spark, range(0, 2), partition=1).write.mode("append").parquet(src)
    starts = spark.createDataFrame([(rules.ALERT_TOPIC, 0, 5)], "topic STRING, `partition` INT, start_offset BIGINT")
    for i, offsets in enumerate([range(5, 8), range(8, 10)]):
        _records(spark, offsets).write.mode("append").parquet(src)
        stream = read_topic_latest_stream(spark, src, starts if i == 0 else starts.limit(0), ckpt)
        stream = stream.select("partition", "offset")
        run_until_idle(stream.writeStream.format("parquet").option("path", out)
                       .option("checkpointLocation", f"{ckpt}/query").start())
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect())
    assert got == [(0, o) for o in range(5, 10)]


def test_publish_writes_key_value_and_source_position(spark, data_dir, scratch):
    rows = readings_republish(spark, f"{data_dir}/sf0.001")
    publish(rows, f"{scratch}/topic")
    back = spark.read.parquet(f"{scratch}/topic")
    assert set(back.columns) == {"key", "value", "timestamp", "source_partition", "source_offset"}
    assert back.count() == rows.count()
    assert back.filter(F.col("value").contains("deepNum")).count() == back.count()


def test_kafka_reader_reports_a_missing_connector(spark):
    import pytest
    from sluice.sources.kafka import ConnectorMissing, read_kafka
    try:
        read_kafka(spark, "localhost:9", rules.ALERT_TOPIC)
    except ConnectorMissing:
        return
    pytest.skip("the Kafka connector is installed; nothing to check without a broker")


def test_batch_routing_writes_topics_and_quarantine(spark, data_dir, scratch):
    from sluice.plans import readings, routing
    base = f"{data_dir}/sf0.001"
    paths = routing.run_routing(spark, base, f"{scratch}/routed")
    topics = spark.read.parquet(paths["topics"])
    assert {r.topic for r in topics.select("topic").distinct().collect()} <= {rules.ALERT_TOPIC, rules.SECOND_TOPIC}
    assert topics.count() == routing.routed_topic_rows(spark, base).count()
    assert spark.read.parquet(paths["quarantine"]).count() == readings.validation_failures(spark, base).count()
