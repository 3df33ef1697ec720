"""Streaming jobs: the classifier, the counting job and its live table, and replay inputs.

All jobs keep their progress in a checkpoint folder; outputs are written per
micro-batch into folders named by batch id (overwritten when a batch is
re-run after a restart), so a restart neither loses nor repeats output.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions import rules
from sluice.functions.codec import NO_TIME, UNDECODABLE, encode_assessment, with_assessment, with_reading
from sluice.operators.counting import change_log_line, count_key_windows, count_windows, window_column
from sluice.operators.timing import DEFAULT_GRACE_MS, DEFAULT_WINDOW_MS
from sluice.sources.topics import ENVELOPE_SCHEMA, POSITION, distinct_records, is_valid_time
from sluice.streaming.named import DAY_MS, NamedTable
from sluice.streaming.ordered import OrderedBatches, start_ordered
from sluice.streaming.store import CountStore
from sluice.streaming.tables import PositionTable

HOUR_MS = 3_600_000
DECODED = ["topic", "partition", "offset", "key", "timestamp", "mac_id", "facility_name", "deep_num",
           "is_valid", "reason"]
QUARANTINED = ["topic", "partition", "offset", "key", "value", "timestamp", "reason"]


def decoded_readings(records: DataFrame) -> DataFrame:
    """Readings with their decoded fields.  Only records that can end in quarantine keep their
    raw value on the way through the shuffle."""
    decoded = with_reading(records)
    can_fail = ~F.col("is_valid") | ~F.coalesce(is_valid_time(F.col("timestamp")), F.lit(False))
    return decoded.withColumn("value", F.when(can_fail, F.col("value")))


def decoded_assessments(records: DataFrame) -> DataFrame:
    """Assessment records with their decoded fields; ``reason`` is null for usable ones."""
    decoded = with_assessment(records).withColumn("reason", F.when(~F.col("is_valid"), F.lit(UNDECODABLE)))
    return decoded.withColumn("value", F.when(~F.col("is_valid"), F.col("value")))


def write_quarantine(records: DataFrame, folder: str, batch_id: int, timed: bool = True) -> None:
    """Write the records that have a ``reason``, or no event time, to ``<folder>/batch_id=<n>/``."""
    late = F.when(F.col("event_time").isNull(), F.lit(NO_TIME)) if timed else F.lit(None)
    failed = records.withColumn("reason", F.coalesce(F.col("reason"), late)).where("reason is not null")
    failed.select(*QUARANTINED).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def start_time_repair(records: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Write every record of a topic once, with ``repaired_time``, to ``<out>/batch_id=<n>/``."""
    def write(timed: DataFrame, batch_id: int) -> None:
        timed.withColumnRenamed("event_time", "repaired_time").write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return start_ordered(records, checkpoint, write)


def start_classifier(readings: DataFrame, topics_dir: str, quarantine_dir: str, checkpoint: str,
                     route_safe: bool = False, route_alerts: bool = True,
                     threshold=rules.DEFAULT_THRESHOLD) -> StreamingQuery:
    """The classifier job: append alerts (and, with ``route_safe``, safe assessments) to file
    topics as key plus JSON value, and quarantine records that cannot be classified.

    Each output topic is a file topic in the envelope layout,
    ``<topics_dir>/<topic>/batch_id=<n>/``, readable with
    :func:`sluice.sources.topics.read_topic` or ``read_topic_stream``; an
    output record keeps the partition and offset of the reading it came from,
    so positions stay unique.  Quarantined records go to
    ``<quarantine_dir>/batch_id=<n>/`` with their position, raw value and
    reason.  A batch re-run after a restart overwrites its own folders.
    """
    # The alert topic carries the five-field codec (nulls written); the second route
    # uses the plain JSON writer, which omits null fields.
    routes = [(rules.ALERT_TOPIC, True)] * route_alerts + [(rules.SECOND_TOPIC, False)] * route_safe

    def write(timed: DataFrame, batch_id: int) -> None:
        warn = rules.is_alert(F.col("deep_num"), threshold)
        usable = timed.where("reason is null and event_time is not null").withColumn("is_warn", warn)
        usable = usable.withColumn("warn_message", rules.warn_message(F.col("key"), F.col("is_warn")))
        for topic, alerts in routes:
            value = encode_assessment(*[F.col(c) for c in ("mac_id", "facility_name", "deep_num", "is_warn", "warn_message")],
                                      keep_nulls=alerts)
            (usable.where(F.col("is_warn") == alerts)
                   .select("key", value.alias("value"), F.lit(topic).alias("topic"), "partition", "offset",
                           F.col("event_time").alias("timestamp"))
                   .write.mode("overwrite").parquet(f"{topics_dir}/{topic}/batch_id={batch_id}"))
        write_quarantine(timed, quarantine_dir, batch_id)

    return start_ordered(readings, checkpoint, write, decoded_readings)


def read_routed(spark: SparkSession, topics_dir: str, topic: str | None = None) -> DataFrame:
    """Read the file topics written by :func:`start_classifier` (envelope columns plus
    ``source_partition`` and ``source_offset``), one topic or both."""
    topics = [topic] if topic else [rules.ALERT_TOPIC, rules.SECOND_TOPIC]
    parts = []
    for name in topics:
        path = f"{topics_dir}/{name}"
        try:
            parts.append(spark.read.schema(ENVELOPE_SCHEMA).parquet(path))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    if not parts:
        return spark.createDataFrame([], ENVELOPE_SCHEMA).select(
            "*", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    df = parts[0]
    for extra in parts[1:]:
        df = df.unionByName(extra)
    return df.select("*", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def counted_stream(records: DataFrame, time_col: str, size_ms: int = DEFAULT_WINDOW_MS,
                   watermark_ms: int | None = None) -> DataFrame:
    """Count decodable, keyed assessment records per key and window of ``time_col``.

    With ``watermark_ms``, windows older than the watermark are closed and
    their state dropped (Spark's global event-time watermark).
    """
    df = with_assessment(records).filter(F.col("is_valid") & F.col("key").isNotNull())
    df = df.filter(F.col(time_col).isNotNull())
    if watermark_ms is not None:
        df = df.withWatermark(time_col, f"{int(watermark_ms)} milliseconds")
    counts = df.groupBy("key", window_column(time_col, size_ms).alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


def start_counter(counts: DataFrame, store: CountStore, checkpoint: str, lines_dir: str | None = None,
                  label: str = rules.CHANGE_LOG_LABEL, trigger_once: bool = False) -> StreamingQuery:
    """Run a count stream in update mode: merge each batch's changed totals into ``store`` and
    write one printed line per changed total to ``lines_dir/batch_id=<n>/`` (text)."""
    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        store.upsert(changed, batch_id)
        lines = changed.select(change_log_line(label, F.col("key"), F.col("window_start"),
                                               F.col("window_end"), F.col("cnt")).alias("line"))
        if lines_dir:
            lines.write.mode("overwrite").text(f"{lines_dir}/batch_id={batch_id}")
        changed.unpersist()

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_replay(spark: SparkSession, records: DataFrame, order_col: str, folder: str,
                 batches: int = 4, files_per_batch: int | None = None,
                 set_times: bool = True) -> tuple[str, int]:
    """Lay a table out as a file stream in ``order_col`` order, for replaying it in batches.

    The rows are cut into ``batches * files_per_batch`` range slices (equal
    values stay in one slice) under ``<folder>/slices``.  A file source takes
    files in modification-time order, ``files_per_batch`` per trigger, so each
    batch of consecutive ranges must be newer than the one before: the slice
    files get their times set to that order where the file system allows it;
    elsewhere (object stores) the batches are copied one after another into
    ``<folder>/ordered``.  Returns the folder to stream from and the number of
    files per trigger.
    """
    per_batch = files_per_batch or spark.sparkContext.defaultParallelism
    slices = f"{folder}/slices"
    (records.repartitionByRange(batches * per_batch, order_col).sortWithinPartitions(order_col)
            .write.mode("overwrite").parquet(slices))
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(slices)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((st.getPath() for st in fs.listStatus(path) if st.getPath().getName().startswith("part-")),
                   key=lambda p: p.getName())
    if set_times:
        base_ms = int(time.time() * 1000) - 1000 * (len(parts) + 1)
        try:
            for i, part in enumerate(parts):
                fs.setTimes(part, base_ms + 1000 * (i // per_batch), -1)
            return slices, per_batch
        except Exception as err:  # file systems without settable times
            if "unsupported" not in str(err).lower() and "not supported" not in str(err).lower():
                raise
    ordered = f"{folder}/ordered"
    for i in range(0, len(parts), per_batch):
        group = [part.toString() for part in parts[i:i + per_batch]]
        spark.read.schema(records.schema).parquet(*group).write.mode("append").parquet(ordered)
        time.sleep(1.0)  # the next batch's files get a later modification time
    return ordered, per_batch


def run_until_idle(query: StreamingQuery) -> None:
    """Process everything available, then stop the query."""
    query.processAllAvailable()
    query.stop()


def wait_for(query: StreamingQuery, done: Callable[[], bool], timeout_s: float = 300.0) -> None:
    """Block until ``done``; raises the query's error if it failed, and ``TimeoutError`` if it
    stopped or took longer before that."""
    deadline = time.time() + timeout_s
    while not done():
        if query.exception():
            raise query.exception()
        if not query.isActive or time.time() > deadline:
            raise TimeoutError("the query stopped or took too long")
        time.sleep(0.2)


def add_counts(table: NamedTable, counts: DataFrame, number: int, keys: list[str], reached_ms: int | None = None,
               retention_ms: int | None = None) -> None:
    """Add the counts of one batch (``*keys, window_start, window_end, cnt``) to a named table.

    ``changed_in`` tells the last batch that changed a row.  With ``retention_ms``, windows
    that start so long before the greatest ``reached_ms`` of all batches leave the table:
    those of whole days as files, those of the day in between row by row.
    """
    facts, cutoff = {}, None
    if reached_ms is not None or table.version() is not None:
        known = table.facts().get("reached_ms") if table.version() is not None else None
        facts["reached_ms"] = max((t for t in (known, reached_ms) if t is not None), default=None)
    if retention_ms is not None and facts.get("reached_ms") is not None:
        cutoff = facts["reached_ms"] - retention_ms

    def combine(rows: DataFrame) -> DataFrame:
        total = rows.groupBy(*keys, "window_start").agg(
            F.max("window_end").alias("window_end"), F.sum("cnt").alias("cnt"), F.max("changed_in").alias("changed_in"))
        return total if cutoff is None else total.where(F.unix_millis("window_start") > cutoff)

    edge = None if cutoff is None else cutoff // DAY_MS
    table.change(counts.withColumn("changed_in", F.lit(number).cast("long")), number, combine,
                 expired=None if edge is None else lambda day: int(day) < edge,
                 also=() if edge is None else [str(edge)], facts=facts)


def write_lines(table: NamedTable, folder: str, number: int, keys: list[str], label: str = rules.CHANGE_LOG_LABEL) -> None:
    """Write one line for each total that batch ``number`` changed, to ``<folder>/batch_id=<number>/``."""
    name = F.col(keys[0]) if len(keys) == 1 else F.to_json(F.struct(*keys))
    line = change_log_line(label, name, F.col("window_start"), F.col("window_end"), F.col("cnt"))
    changed = table.read().where(F.col("changed_in") == number)
    changed.select(line.alias("line")).write.mode("overwrite").text(f"{folder}/batch_id={number}")


def start_event_time_counter(records: DataFrame, table: NamedTable, checkpoint: str, prepare: Callable[[DataFrame], DataFrame],
                             counted: Column, quarantine_dir: str | None = None, size_ms: int = DEFAULT_WINDOW_MS,
                             grace_ms: int = DEFAULT_GRACE_MS) -> StreamingQuery:
    """Count records per key and tumbling window of record time, as a stream, with the exact
    per-partition lateness rule.

    ``prepare`` decodes the records (``reason`` null for usable ones) and ``counted`` says
    which of them count.  The table holds the totals of all windows; a batch that runs again
    after a restart isn't added again.  Records that cannot be decoded or timed go to
    ``quarantine_dir``.
    """
    def write(timed: DataFrame, batch_id: int) -> None:
        add_counts(table, count_key_windows(timed.filter("kept"), "event_time", size_ms), batch_id, ["key"])
        if quarantine_dir:
            write_quarantine(timed, quarantine_dir, batch_id)

    return start_ordered(records, checkpoint, write, prepare, OrderedBatches(checkpoint, counted, size_ms, grace_ms))


def with_poll_time(records: DataFrame, polls: DataFrame) -> DataFrame:
    """The records that ``polls`` holds, with ``polled_at``, the time of their first poll."""
    low, high = records.agg(F.min("offset"), F.max("offset")).first()
    # The bounds reach the scan of the log, which lies in about the same order.
    own = polls.where(F.col("offset").between(low, high)) if low is not None else polls.limit(0)
    return records.join(own.groupBy(*POSITION).agg(F.min("consumed_at").alias("polled_at")), POSITION)


def start_poll_time_counter(records: DataFrame, polls: DataFrame, table: NamedTable, checkpoint: str, keys: list[str],
                            lines_dir: str | None = None, quarantine_dir: str | None = None,
                            size_ms: int = DEFAULT_WINDOW_MS, retention_ms: int | None = None) -> StreamingQuery:
    """Count assessment records per ``keys`` and tumbling window of the time a group first polled them.

    ``polls`` holds ``topic, partition, offset, consumed_at``.  A group that starts at the
    latest offset never polls the backlog, so the records before its first poll of a
    partition aren't counted.  Null station keys aren't counted either; payload fields may be
    null.  Each total that changes is printed to ``lines_dir`` as a line.
    """
    batches = OrderedBatches(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = distinct_records(decoded_assessments(batches.fresh(batch, batch_id))).persist()
        counted = with_poll_time(fresh.where("is_valid"), polls)
        if keys == ["key"]:
            counted = counted.where("key is not null")
        reached = counted.agg(F.max(F.unix_millis("polled_at"))).first()[0]
        add_counts(table, count_windows(counted, keys, "polled_at", size_ms), batch_id, keys, reached, retention_ms)
        if lines_dir:
            write_lines(table, lines_dir, batch_id, keys)
        if quarantine_dir:
            write_quarantine(fresh, quarantine_dir, batch_id, timed=False)
        batches.save(fresh, batch_id)
        fresh.unpersist()

    return records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()


def counted_reading(threshold=rules.DEFAULT_THRESHOLD) -> Column:
    """Whether a counter takes a decoded reading: a valid alert with a key."""
    return F.col("is_valid") & rules.is_alert(F.col("deep_num"), threshold) & F.col("key").isNotNull()


def counted_assessment() -> Column:
    """Whether a counter takes a decoded assessment: any decodable value with a key."""
    return F.col("is_valid") & F.col("key").isNotNull()


def start_readings_table(readings: DataFrame, table: PositionTable, quarantine_dir: str, checkpoint: str) -> StreamingQuery:
    """Load valid readings into a typed table keyed by position, and quarantine the others."""
    columns = ["topic", "partition", "offset", "key", "mac_id", "facility_name", "deep_num", "timestamp", "event_time"]

    def write(timed: DataFrame, batch_id: int) -> None:
        table.merge(timed.sparkSession, timed.where("is_valid").select(*columns), batch_id)
        write_quarantine(timed.withColumn("event_time", F.coalesce("event_time", "timestamp")), quarantine_dir, batch_id)

    return start_ordered(readings, checkpoint, write, decoded_readings)


def start_station_status(readings: DataFrame, table: NamedTable, checkpoint: str, quarantine_dir: str,
                         threshold=rules.DEFAULT_THRESHOLD) -> StreamingQuery:
    """Keep one row per station key: its valid reading with the greatest event time (ties: greatest
    partition, then offset).  A late reading never replaces a newer one, so the cut into
    batches doesn't matter, and a change rewrites only the buckets of its stations."""
    newest = ["event_time", "partition", "offset", "mac_id", "facility_name", "deep_num"]

    def latest(rows: DataFrame) -> DataFrame:
        found = rows.groupBy("key").agg(F.max(F.struct(*newest)).alias("r"))
        return found.select("key", "r.partition", "r.offset", "r.event_time", "r.mac_id", "r.facility_name", "r.deep_num",
                            rules.is_alert(F.col("r.deep_num"), threshold).alias("is_warn"))

    def write(timed: DataFrame, batch_id: int) -> None:
        table.change(latest(timed.where("is_valid and key is not null and event_time is not null")), batch_id, latest)
        write_quarantine(timed, quarantine_dir, batch_id)

    return start_ordered(readings, checkpoint, write, decoded_readings)


def start_level_history(readings: DataFrame, table: NamedTable, checkpoint: str, quarantine_dir: str) -> StreamingQuery:
    """Condense valid readings to one row per station key and UTC hour of event time.

    The table holds sums rather than means, so new readings of an hour are added to it
    without reading its old ones again.
    """
    def condensed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key", "hour").agg(
            F.sum("readings").alias("readings"), F.min("min_level").alias("min_level"), F.max("max_level").alias("max_level"),
            F.sum("level_sum").alias("level_sum"), F.max("last").alias("last"))

    def write(timed: DataFrame, batch_id: int) -> None:
        hour = F.timestamp_millis(F.floor(F.unix_millis("event_time") / HOUR_MS) * HOUR_MS)
        level = F.col("deep_num")
        single = timed.where("is_valid and key is not null and event_time is not null").select(
            "key", hour.alias("hour"), F.lit(1).cast("long").alias("readings"), level.alias("min_level"), level.alias("max_level"),
            level.cast("double").alias("level_sum"), F.struct("event_time", "partition", "offset", "deep_num").alias("last"))
        table.change(condensed(single), batch_id, condensed)
        write_quarantine(timed, quarantine_dir, batch_id)

    return start_ordered(readings, checkpoint, write, decoded_readings)


def level_history(table: NamedTable) -> DataFrame:
    """The history as it is read: with means instead of sums."""
    return table.read().select("key", "hour", "readings", "min_level", "max_level",
                               (F.col("level_sum") / F.col("readings")).alias("mean_level"), F.col("last.deep_num").alias("last_level"))
