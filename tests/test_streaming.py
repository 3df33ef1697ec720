"""Streaming jobs: results equal the batch rules across micro-batches and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.operators.counting import count_key_windows
from sluice.operators.ordered import cluster_positions
from sluice.operators.timing import repair_times
from sluice.sources.topics import ENVELOPE_SCHEMA
from sluice.streaming.jobs import (counted_stream, read_routed, run_until_idle, start_classifier,
                                   start_counter, start_time_repair)
from sluice.streaming.store import CountStore

T0 = datetime(2024, 6, 1, tzinfo=timezone.utc)
BAD_TIME = datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=timezone.utc)


def envelope_rows():
    """Readings in two partitions with invalid first times, repeats, late times and bad values.

    The station keys, device ids and depths are made up for the test.
    """
    rows = []
    for p in (0, 1):
        for o in range(40):
            late = 40 if o % 7 == 3 else (2 * 86_400 if o % 19 == 7 else 0)
            ts = BAD_TIME if (o == 0 or o % 13 == 5) else T0 + timedelta(seconds=3 * o - late)
            depth = 500 + (o * 7 + p) % 40
            value = None if o % 17 == 9 else f'{{"deepNum":{depth},"macId":"m{p}","facilityName":"f"}}'
            key = None if o % 11 == 4 else f"10{o % 3}"
            rows.append((key, value, rules.READINGS_TOPIC, p, o, ts))
            if o % 10 == 2:
                rows.append((key, value, rules.READINGS_TOPIC, p, o, ts))
    return rows


def write_slices(spark, rows, folder, slices=4):
    """Write rows as ``slices`` files, each holding a later offset range than the one before."""
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    width = 40 // slices
    for i in range(slices):
        part = df.filter((F.col("offset") >= i * width) & (F.col("offset") < (i + 1) * width))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/slice={i}")
    return df


def _batch_repair(df):
    out = repair_times(cluster_positions(df.select("topic", "partition", "offset", "timestamp")),
                       out="repaired_time")
    return {(r.partition, r.offset): r.repaired_time for r in out.collect()}


def test_stream_repair_equals_batch_across_restart(spark, scratch):
    rows = envelope_rows()
    df = write_slices(spark, rows, f"{scratch}/in")
    expected = _batch_repair(df)
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    # Feed the slices one folder at a time into one streaming source folder; stop and restart midway.
    src = f"{scratch}/src"
    for i in range(4):
        spark.read.parquet(f"{scratch}/in/slice={i}").write.mode("append").parquet(f"{src}/batch={i}")
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        run_until_idle(start_time_repair(stream.select("topic", "partition", "offset", "timestamp"), out, ckpt))
    got = {(r.partition, r.offset): r.repaired_time for r in spark.read.parquet(out).collect()}
    assert len(spark.read.parquet(out).collect()) == len(expected)
    assert got == expected


def test_counter_store_equals_batch_and_reruns_change_nothing(spark, scratch):
    rows = [("k1", '{"deepNum":1}', rules.ALERT_TOPIC, 0, i, T0 + timedelta(seconds=i)) for i in range(20)]
    rows += [("k2", '{"deepNum":2,"isWarn":true}', rules.ALERT_TOPIC, 1, i, T0 + timedelta(seconds=2 * i))
             for i in range(10)]
    rows += [(None, '{"deepNum":3}', rules.ALERT_TOPIC, 1, 50, T0), ("k3", "not json", rules.ALERT_TOPIC, 1, 51, T0),
             ("k3", '{"isWarn":"yes"}', rules.ALERT_TOPIC, 1, 52, T0)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("processing_time", F.col("timestamp"))
    src = f"{scratch}/src"
    store = CountStore(f"{scratch}/store")
    schema = f"{ENVELOPE_SCHEMA}, processing_time TIMESTAMP"
    for i, cut in enumerate([(0, 8), (8, 20), (20, 60)]):
        df.filter((F.col("offset") >= cut[0]) & (F.col("offset") < cut[1])).write.mode("append").parquet(
            f"{src}/batch={i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        run_until_idle(start_counter(counted_stream(stream, "processing_time"), store, f"{scratch}/ckpt",
                                     lines_dir=f"{scratch}/lines"))
    expected = count_key_windows(df.filter(F.col("key").isin("k1", "k2")), "processing_time", 5000)
    table = store.read(spark)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, expected.collect()))
    # Re-running a batch with its own totals leaves the table as it was.
    before = sorted(map(tuple, table.collect()))
    first_batch = spark.read.parquet(f"{scratch}/store/changes/batch_id=0").collect()
    store.upsert(spark.createDataFrame(first_batch, "key STRING, window_start TIMESTAMP, "
                                                    "window_end TIMESTAMP, cnt BIGINT"), 0)
    assert sorted(map(tuple, store.read(spark).collect())) == before
    lines = spark.read.text(f"{scratch}/lines").collect()
    assert all(r.value.startswith("[Customer Transactions Counts]: [k") for r in lines)
    # The last printed total of each window is the stored total.
    last = {}
    for r in sorted(lines, key=lambda r: r.batch_id):
        window, cnt = r.value.split(": ", 1)[1].rsplit(", ", 1)
        last[window] = int(cnt)
    stored = {f"[{row.key}@{int(row.window_start.replace(tzinfo=timezone.utc).timestamp() * 1000)}/"
              f"{int(row.window_end.replace(tzinfo=timezone.utc).timestamp() * 1000)}]": row.cnt
              for row in store.read(spark).collect()}
    assert last == stored


def test_classifier_stream_restart_loses_and_repeats_nothing(spark, scratch):
    rows = envelope_rows()
    write_slices(spark, rows, f"{scratch}/in")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(4):
        spark.read.parquet(f"{scratch}/in/slice={i}").write.mode("append").parquet(f"{src}/batch={i}")
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
        run_until_idle(start_classifier(stream, f"{out}/topics", f"{out}/quarantine", ckpt, route_safe=True))
    alerts = read_routed(spark, f"{out}/topics", rules.ALERT_TOPIC)
    safe = read_routed(spark, f"{out}/topics", rules.SECOND_TOPIC)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    positions = [(r.source_partition, r.source_offset) for r in alerts.unionByName(safe).collect()]
    assert len(positions) == len(set(positions))
    distinct = {(p, o) for (_, _, _, p, o, _) in rows}
    assert len(positions) + quarantine.count() == len(distinct)
    assert alerts.filter(~F.col("value").contains('"isWarn":true')).count() == 0


def test_classifier_topics_feed_the_counter_as_a_stream(spark, scratch):
    from sluice.sources.topics import read_topic_stream
    rows = envelope_rows()
    write_slices(spark, rows, f"{scratch}/in", slices=1)
    readings = spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(
        f"{scratch}/in")
    run_until_idle(start_classifier(readings, f"{scratch}/topics", f"{scratch}/quarantine", f"{scratch}/ck1"))
    alerts = read_topic_stream(spark, f"{scratch}/topics/{rules.ALERT_TOPIC}").withColumn(
        "processing_time", F.col("timestamp"))
    store = CountStore(f"{scratch}/store")
    run_until_idle(start_counter(counted_stream(alerts, "processing_time"), store, f"{scratch}/ck2"))
    written = read_routed(spark, f"{scratch}/topics", rules.ALERT_TOPIC)
    expected = count_key_windows(written.filter(F.col("key").isNotNull()), "timestamp", 5000)
    assert written.count() > 0
    assert sorted(map(tuple, store.read(spark).collect())) == sorted(map(tuple, expected.collect()))


def test_replay_without_settable_file_times_keeps_batch_order(spark, scratch):
    from sluice.streaming.jobs import write_replay
    df = spark.range(0, 400).withColumnRenamed("id", "offset")
    path, per_batch = write_replay(spark, df, "offset", f"{scratch}/replay", batches=3, files_per_batch=2,
                                   set_times=False)
    stream = spark.readStream.schema("offset BIGINT").option("maxFilesPerTrigger", str(per_batch)).parquet(path)
    seen = []

    def record(batch, batch_id):
        seen.append((batch_id, batch.agg(F.min("offset"), F.max("offset")).first()))

    run_until_idle(stream.writeStream.foreachBatch(record).option("checkpointLocation", f"{scratch}/ck").start())
    ranges = [r for _, r in sorted(seen) if r[0] is not None]
    assert len(ranges) >= 2 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert sum(1 for _ in ranges) <= 3
