"""Queries that run the streaming jobs and return what these have written.

A job keeps its checkpoint, its named tables and its topics in one folder.  Without a
``folder``, a run takes a fresh one under the session's ``spark.checkpoint.dir``; with the
folder of an earlier run, it carries on from there and reads only new files.  Streams read
the tables' own files, so nothing is copied first.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.functions.codec import with_assessment, with_reading
from sluice.operators.timing import DAY_MS, DEFAULT_GRACE_MS, DEFAULT_WINDOW_MS, stamp_processing_time
from sluice.plans.assessments import PAYLOAD, scan_lines
from sluice.plans.common import ASSESSMENTS, MESSAGES, consumed, messages
from sluice.session import work_dir
from sluice.sources.topics import BATCH_BYTES, is_valid_time, stream_table
from sluice.streaming import jobs
from sluice.streaming.corrections import CorrectedCounts
from sluice.streaming.named import NamedTable, hash_bucket, day_bucket, scan
from sluice.streaming.notices import DEFAULT_QUIET_MS, Notices
from sluice.streaming.store import CountStore

REPLAY_BATCHES = 4
#: Names of the lasting tables.
ALERT_COUNTS, PAYLOAD_COUNTS = "alert_counts", "payload_counts"
STATION_STATUS, LEVEL_HISTORY = "station_status", "level_history"
COUNTED = ["window_start", "window_end", "cnt"]


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start streaming queries with ``partitions`` state partitions (default: the cluster's
    parallelism).

    A stateful query fixes its partition count at its first start and keeps it
    in the checkpoint; a streaming query copies the session settings when it
    starts, so the setting is only changed around the start call.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _replayed(spark: SparkSession, records: DataFrame, order_col: str, folder: str) -> DataFrame:
    """``records`` written in ``order_col`` order and read back as a file stream of a few
    micro-batches (the schema is declared, not inferred)."""
    path, per_batch = jobs.write_replay(spark, records, order_col, f"{folder}/replay", REPLAY_BATCHES)
    return spark.readStream.schema(records.schema).option("maxFilesPerTrigger", str(per_batch)).parquet(path)


def start_poll_time_counts(spark: SparkSession, base: str, folder: str, topic: str = rules.ALERT_TOPIC,
                           group_id: str = rules.COUNTER_GROUP, keys: tuple[str, ...] = ("key",), name: str = ALERT_COUNTS,
                           retention_ms: int | None = None, batch_bytes: int = BATCH_BYTES):
    """Start the counting job of a group on its topic; returns the query and its named table."""
    table = NamedTable(spark, folder, name, day_bucket("window_start"))
    records = stream_table(spark, base, ASSESSMENTS, batch_bytes).where(F.col("topic") == topic)
    query = jobs.start_poll_time_counter(
        records, consumed(spark, base, group_id, topic), table, f"{folder}/{name}_checkpoint", list(keys),
        lines_dir=f"{folder}/{name}_lines", quarantine_dir=f"{folder}/{name}_quarantine", retention_ms=retention_ms)
    return query, table


def alert_counts_by_poll_time(spark: SparkSession, base: str, folder: str | None = None, retention_ms: int | None = None) -> DataFrame:
    """The counting job: alerts per key per 5-second window of the time the group first polled them.

    The group skipped the backlog at its first start.  Totals are kept in a named table,
    every changed total is printed as a line, and undecodable values are quarantined.
    """
    query, table = start_poll_time_counts(spark, base, folder or _run_folder(spark, "counts"), retention_ms=retention_ms)
    jobs.run_until_idle(query)
    return table.read().select("key", *COUNTED)


def payload_counts_by_poll_time(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The second counter: identical payloads on the second topic per 5-second poll window."""
    query, table = start_poll_time_counts(spark, base, folder or _run_folder(spark, "payloads"), rules.SECOND_TOPIC,
                                          rules.VALUE_COUNTER_GROUP, tuple(PAYLOAD), PAYLOAD_COUNTS)
    jobs.run_until_idle(query)
    return table.read().select(*PAYLOAD, *COUNTED)


def count_change_log(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The counting job's printed lines: for each key and window the last one."""
    folder = folder or _run_folder(spark, "lines")
    alert_counts_by_poll_time(spark, base, folder)
    lines = spark.read.schema("value STRING, batch_id BIGINT").text(f"{folder}/{ALERT_COUNTS}_lines")
    window = F.regexp_extract("value", r"(?s)^(.*), \d+$", 1)
    return lines.groupBy(window.alias("window")).agg(F.max_by("value", "batch_id").alias("line")).select("line")


def count_store_scan(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The interactive query: every stored key and window with its ``Count for<key>:<cnt>`` line.

    Only the named count table is read.  Without a ``folder`` that holds one, the counting
    job fills it first.
    """
    if folder is None:
        folder = _run_folder(spark, "scan")
        alert_counts_by_poll_time(spark, base, folder)
    return scan_lines(scan(spark, folder, ALERT_COUNTS))


def window_expiry(spark: SparkSession, base: str, retention_ms: int = DAY_MS, folder: str | None = None) -> DataFrame:
    """The count table of a job that drops windows older than the retention behind stream time
    (the latest processing time counted) with every batch."""
    return alert_counts_by_poll_time(spark, base, folder, retention_ms)


def running_store_scan(spark: SparkSession, base: str) -> DataFrame:
    """Scan the count table while the counting job still runs, as the interactive query does
    after a fixed wait.  The scan is written out before the job stops."""
    folder = _run_folder(spark, "running-scan")
    query, table = start_poll_time_counts(spark, base, folder)
    try:
        jobs.wait_for(query, lambda: table.version() is not None)
        scan_lines(scan(spark, folder, ALERT_COUNTS)).write.parquet(f"{folder}/scan")
    finally:
        query.stop()
    return spark.read.parquet(f"{folder}/scan")


def count_store_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The named count table after the counting job has merged every batch's changed totals."""
    folder = _run_folder(spark, "upsert")
    alert_counts_by_poll_time(spark, base, folder)
    return scan(spark, folder, ALERT_COUNTS).select("key", *COUNTED)


def wall_clock_alert_counts(spark: SparkSession, base: str) -> DataFrame:
    """Alert counts per key per 5-second window of the live wall clock when the counter reads the
    alert topic: the counting job with processing time taken from the clock, as a stream
    processor without a timestamp extractor counts (not reproducible between runs)."""
    folder = _run_folder(spark, "wall-clock-counts")
    # Copies of a position in the dump are read in the same moment: drop them with
    # state bounded by an hour of processing time.
    stream = (stamp_processing_time(
        stream_table(spark, base, ASSESSMENTS).filter(F.col("topic") == rules.ALERT_TOPIC))
        .withWatermark("processing_time", "1 hour")
        .dropDuplicatesWithinWatermark(["topic", "partition", "offset"]))
    store = CountStore(f"{folder}/store")
    with state_partitions(spark):
        query = jobs.start_counter(jobs.counted_stream(stream, "processing_time"), store, f"{folder}/checkpoint")
    jobs.run_until_idle(query)
    return store.read(spark)


def watermark_window_counts(spark: SparkSession, base: str, size_ms: int = DEFAULT_WINDOW_MS,
                            delay_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Streaming 5-second alert counts of record time with Spark's global event-time watermark
    (delay = the grace period) in place of the per-partition lateness rule.

    Readings are replayed in record-time order; records without a valid time
    are not counted.
    """
    folder = _run_folder(spark, "watermark-counts")
    stream = _replayed(spark, messages(spark, base), "timestamp", folder)
    alerts = with_reading(stream).filter(F.col("is_valid") & rules.is_alert(F.col("deep_num"))
                                         & F.col("key").isNotNull() & is_valid_time(F.col("timestamp")))
    counts = (alerts.withWatermark("timestamp", f"{int(delay_ms)} milliseconds")
              .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
              .groupBy("key", F.window("timestamp", f"{size_ms} milliseconds").alias("w"))
              .agg(F.count(F.lit(1)).alias("cnt"))
              .select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))
    store = CountStore(f"{folder}/store")
    with state_partitions(spark):
        query = jobs.start_counter(counts, store, f"{folder}/checkpoint")
    jobs.run_until_idle(query)
    return store.read(spark)


def streaming_timestamp_repair(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Timestamp repair run as a stream: each partition's greatest valid time is carried from one
    micro-batch to the next, and through restarts."""
    folder = folder or _run_folder(spark, "stream-repair")
    records = stream_table(spark, base, MESSAGES).select("topic", "partition", "offset", "timestamp")
    jobs.run_until_idle(jobs.start_time_repair(records, f"{folder}/out", f"{folder}/checkpoint"))
    return (spark.read.schema("`partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP, repaired_time TIMESTAMP")
            .parquet(f"{folder}/out").select("partition", "offset", "timestamp", "repaired_time"))


def readings_table_upsert(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The typed readings table, loaded from the topic in batches that insert only new positions;
    invalid records go to a quarantine folder."""
    folder = folder or _run_folder(spark, "readings-table")
    table = jobs.PositionTable(f"{folder}/table")
    jobs.run_until_idle(jobs.start_readings_table(stream_table(spark, base, MESSAGES), table, f"{folder}/quarantine",
                                                  f"{folder}/checkpoint"))
    return table.read(spark).drop("topic")


def fused_readings_alert_counts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Readings to alert counts in one streaming job: invalid readings are quarantined, alerts are
    counted per key and 5-second window of record time under the per-partition grace rule, and
    the totals are kept in a named table."""
    return _event_time_counts(spark, base, MESSAGES, None, jobs.decoded_readings, jobs.counted_reading(),
                              folder or _run_folder(spark, "fused-counts"))


def alert_counts_event_time(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The counting job on record time, as a stream over the alert topic: decodable keyed
    records per key and 5-second window, records past their window's grace dropped."""
    return _event_time_counts(spark, base, ASSESSMENTS, rules.ALERT_TOPIC, jobs.decoded_assessments,
                              jobs.counted_assessment(), folder or _run_folder(spark, "event-time-counts"))


def _event_time_counts(spark, base, source, topic, prepare, counted, folder) -> DataFrame:
    records = stream_table(spark, base, source)
    if topic:
        records = records.where(F.col("topic") == topic)
    table = NamedTable(spark, folder, ALERT_COUNTS, day_bucket("window_start"))
    jobs.run_until_idle(jobs.start_event_time_counter(records, table, f"{folder}/checkpoint", prepare, counted,
                                                      quarantine_dir=f"{folder}/quarantine"))
    return table.read().select("key", *COUNTED)


def station_current_status(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every station's newest reading by event time, kept in a named table while readings arrive."""
    folder = folder or _run_folder(spark, "station-status")
    table = NamedTable(spark, folder, STATION_STATUS, hash_bucket("key"))
    jobs.run_until_idle(jobs.start_station_status(stream_table(spark, base, MESSAGES), table, f"{folder}/checkpoint",
                                                  f"{folder}/quarantine"))
    return table.read()


def station_level_history(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Hourly water levels per station, kept as a lasting table; a run adds only new readings."""
    folder = folder or _run_folder(spark, "level-history")
    table = NamedTable(spark, folder, LEVEL_HISTORY, day_bucket("hour"))
    jobs.run_until_idle(jobs.start_level_history(stream_table(spark, base, MESSAGES), table, f"{folder}/checkpoint",
                                                 f"{folder}/quarantine"))
    return jobs.level_history(table)


def corrected_alert_counts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Alert counts of 5-second windows that stay complete: alerts that came after their window had
    closed are in ``cnt`` too, and ``late_cnt`` tells how many.  Files may arrive in any order."""
    folder = folder or _run_folder(spark, "corrected-counts")
    counts = CorrectedCounts(spark, folder)
    jobs.run_until_idle(counts.start(stream_table(spark, base, MESSAGES)))
    return counts.read()


def alert_notifications(spark: SparkSession, base: str, folder: str | None = None, quiet_ms: int = DEFAULT_QUIET_MS) -> DataFrame:
    """The alerts that people are told about: one per station, then none until a quiet period has
    passed; ``held_back`` counts the alerts in between."""
    notices = Notices(spark, folder or _run_folder(spark, "notices"), quiet_ms)
    records = stream_table(spark, base, ASSESSMENTS).where(F.col("topic") == rules.ALERT_TOPIC)
    jobs.run_until_idle(notices.start(records, consumed(spark, base, rules.COUNTER_GROUP, rules.ALERT_TOPIC)))
    return notices.read()


def _classifier_run(spark: SparkSession, base: str, folder: str | None, alerts: bool, safe: bool) -> DataFrame:
    """Run the classifier stream over the readings topic and return the routed records, decoded."""
    folder = folder or _run_folder(spark, "classifier")
    jobs.run_until_idle(jobs.start_classifier(stream_table(spark, base, MESSAGES), f"{folder}/topics", f"{folder}/quarantine",
                                              f"{folder}/checkpoint", route_safe=safe, route_alerts=alerts))
    topic = None if alerts and safe else rules.ALERT_TOPIC if alerts else rules.SECOND_TOPIC
    return with_assessment(jobs.read_routed(spark, f"{folder}/topics", topic))


_ROUTED = ["source_partition", "source_offset", "key", "value", "timestamp", "mac_id", "facility_name", "deep_num",
           "is_warn", "warn_message"]


def readings_to_alert_topic(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The classifier job as a stream: readings read from the earliest offset with the envelope
    schema, invalid or timeless records quarantined with a reason, alerts appended to the alert
    topic as key plus JSON; the topic is read back and decoded."""
    return _classifier_run(spark, base, folder, alerts=True, safe=False).select(*_ROUTED)


def safe_route_job(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The second route as a stream: safe readings appended to the second topic with their
    assessment JSON (null fields omitted), read back and decoded."""
    return _classifier_run(spark, base, folder, alerts=False, safe=True).select(*_ROUTED)


def routed_assessment_topics(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every valid, timed reading written by the classifier stream to exactly one of the two
    topics, read back from the topic folders."""
    return _classifier_run(spark, base, folder, alerts=True, safe=True).select(
        "source_partition", "source_offset", "topic", "key", "is_warn", "warn_message", "timestamp")
