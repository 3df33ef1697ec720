"""Alert counts that late and out-of-order records correct, each exactly once.

Whether an alert was late depends on all records at lower offsets of its partition, and so
does the time of a record without a valid one.  A lasting table therefore keeps a narrow
row for each record, in ranges of offsets.  A batch rewrites the ranges that it adds to,
and counts these anew, along with later ranges for which it changed the greatest time
before them.  Records usually arrive in order, which touches the last range only.  A
range's counts replace its earlier ones, so nothing is corrected twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.timing import DEFAULT_GRACE_MS, DEFAULT_WINDOW_MS, tumbling_start_ms, within_grace
from sluice.sources.topics import is_valid_time
from sluice.streaming.jobs import counted_reading, decoded_readings, write_quarantine
from sluice.streaming.named import NamedTable

#: Offsets in a range; one task puts a range in order.
RANGE = 1 << 22
RECORDS, COUNTS = "counted_records", "corrected_counts"


def _range() -> Column:
    return F.concat_ws(".", "partition", F.floor(F.col("offset") / F.lit(RANGE)))


def greatest_before(greatest: dict[str, int | None]) -> dict[str, int | None]:
    """For each range the greatest value of all earlier ranges of its partition."""
    before, reached = {}, {}
    for name in sorted(greatest, key=lambda n: tuple(map(int, n.split(".")))):
        partition = name.split(".")[0]
        before[name] = reached.get(partition)
        reached[partition] = max((v for v in (before[name], greatest[name]) if v is not None), default=None)
    return before


class CorrectedCounts:
    """The counts of one topic's alerts, kept in ``folder``.

    The driver handles two numbers for each range of four million offsets, which the count
    table's version file keeps.
    """

    def __init__(self, spark: SparkSession, folder: str, size_ms: int = DEFAULT_WINDOW_MS, grace_ms: int = DEFAULT_GRACE_MS):
        self.folder, self.size_ms, self.grace_ms = folder, size_ms, grace_ms
        self.records = NamedTable(spark, folder, RECORDS, _range())
        self.counts = NamedTable(spark, folder, COUNTS, F.col("range"))

    def start(self, readings: DataFrame) -> StreamingQuery:
        """Count a stream of readings; batches may hold any offsets, and repeated records."""
        return readings.writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def add(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_readings(batch).persist()
        rows = decoded.select("partition", "offset", F.when(counted_reading(), F.col("key")).alias("key"), "timestamp")
        self.records.change(rows, batch_id, lambda both: both.dropDuplicates(["partition", "offset"]))
        write_quarantine(decoded, f"{self.folder}/quarantine", batch_id, timed=False)
        touched = {name for (name,) in rows.select(_range()).distinct().collect()}
        decoded.unpersist()
        if touched:
            self._count(touched, batch_id)

    def _count(self, touched: set[str], number: int) -> None:
        known = self.counts.facts() if self.counts.version() is not None else {}
        valid, reached = dict(known.get("valid", {})), dict(known.get("reached", {}))
        times_before, reached_before = greatest_before(valid), greatest_before(reached)

        time = F.when(is_valid_time(F.col("timestamp")), F.unix_micros("timestamp"))
        valid |= dict(self.records.read(sorted(touched)).groupBy(_range()).agg(F.max(time)).collect())
        times = greatest_before(valid)
        changed = touched | {name for name in times if times[name] != times_before.get(name)}
        alerts = self._alerts(changed, times)
        reached |= dict.fromkeys(changed) | dict(alerts.groupBy("range").agg(F.max(F.unix_micros("event_time"))).collect())
        streams = greatest_before(reached)
        changed |= {name for name in streams if streams[name] != reached_before.get(name)}

        upto = Window.partitionBy("range").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
        alerts = self._alerts(changed, times, streams)
        alerts = alerts.withColumn("stream_time", F.greatest(F.max("event_time").over(upto), F.timestamp_micros("stream_before")))
        late = ~within_grace(F.col("event_time"), F.col("stream_time"), self.size_ms, self.grace_ms)
        start = tumbling_start_ms(F.col("event_time"), self.size_ms)
        counts = alerts.groupBy("range", "key", start.alias("start")).agg(F.count("*").alias("cnt"), F.count(F.when(late, 1)).alias("late_cnt"))
        rows = counts.select("range", "key", F.timestamp_millis("start").alias("window_start"),
                             F.timestamp_millis(F.col("start") + self.size_ms).alias("window_end"), "cnt", "late_cnt",
                             F.lit(number).cast("long").alias("changed_in"))
        self.counts.change(rows, number, lambda both: both.where(F.col("changed_in") == number), also=changed,
                           facts={"valid": valid, "reached": reached})

    def _alerts(self, ranges: set[str], times: dict[str, int | None], streams: dict[str, int | None] | None = None) -> DataFrame:
        """Counted alerts of some ranges with their event times, given what came before each range."""
        names = sorted(ranges)
        before = [(name, times[name], streams[name] if streams else None) for name in names]
        rows = self.records.read(names).withColumn("range", _range())
        rows = rows.join(rows.sparkSession.createDataFrame(before, "range string, time_before long, stream_before long"), "range")
        valid = is_valid_time(F.col("timestamp"))
        earlier = Window.partitionBy("range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
        repaired = F.greatest(F.max(F.when(valid, F.col("timestamp"))).over(earlier), F.timestamp_micros("time_before"))
        timed = rows.withColumn("event_time", F.when(valid, F.col("timestamp")).otherwise(repaired))
        return timed.where("key is not null and event_time is not null")

    def read(self) -> DataFrame:
        """The totals of all windows, also while the job runs."""
        return self.counts.read().groupBy("key", "window_start", "window_end").agg(
            F.sum("cnt").alias("cnt"), F.sum("late_cnt").alias("late_cnt"))
