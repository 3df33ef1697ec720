"""Record times and lateness in streams, by the operators that the batch queries use.

What a micro-batch needs to know of earlier ones is one row per topic partition: the
greatest valid time, the stream time and the last offset.  The rows lie beside the
stream's checkpoint in a table per micro-batch.  A batch reads the one before it, works
out its own records with :mod:`sluice.operators.timing`, which divides a busy partition
into offset ranges, and writes the next.  A batch that runs again after a restart starts
from the same table and comes to the same results.

Batches of a partition go forward in offsets.  Records at or below the last offset are
copies of records that were handled before, or came out of order; they are set aside in a
folder of their own rather than dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.ordered import cluster_positions
from sluice.operators.timing import DEFAULT_GRACE_MS, DEFAULT_WINDOW_MS, repair_times, stream_times, within_grace
from sluice.sources.topics import is_valid_time, spread
from sluice.streaming.files import OwnFolders
from sluice.streaming.store import child_ids

STATE = "topic STRING, `partition` INT, max_valid TIMESTAMP, reached TIMESTAMP, last_offset BIGINT"
PARTITION = ["topic", "partition"]
#: Tables of earlier batches that stay; a restart runs at most the last batch again.
KEPT_STATES = 5


class OrderedBatches:
    """Gives the records of each micro-batch their times, carrying on from the batches before.

    ``counted`` marks the records that move stream time on; with it, records also get
    ``stream_time`` and ``kept``, whether their window was still open.
    """

    def __init__(self, checkpoint: str, counted: Column | None = None, size_ms: int = DEFAULT_WINDOW_MS, grace_ms: int = DEFAULT_GRACE_MS):
        self.folder, self.counted, self.size_ms, self.grace_ms = f"{checkpoint.rstrip('/')}/partitions", counted, size_ms, grace_ms
        self.aside, self.own = f"{checkpoint.rstrip('/')}/aside", OwnFolders()

    def _state(self, batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        earlier = [n for n in child_ids(spark, self.folder, "batch_id") if n < batch_id]
        return spark.read.schema(STATE).parquet(f"{self.folder}/batch_id={earlier[-1]}") if earlier else spark.createDataFrame([], STATE)

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Records above the last offset of their partition (copies within the batch stay), with
        what is known of that; all others are set aside."""
        known = batch.join(self._state(batch, batch_id), PARTITION, "left")
        is_new = F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))
        known.where(~is_new).select(*batch.columns).write.mode("overwrite").parquet(f"{self.aside}/batch_id={batch_id}")
        return spread(known.where(is_new)).drop("last_offset")

    def timed(self, batch: DataFrame, batch_id: int, prepare: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
        """The new records of ``batch``, each once, with ``event_time``.

        ``prepare`` decodes the records; the greatest times before each offset range come
        from the undecoded ones.
        """
        records = self.fresh(batch, batch_id)
        timed = repair_times(cluster_positions(prepare(records)), summary_from=records.select(*PARTITION, "offset", "timestamp"))
        event_time = F.when(is_valid_time(F.col("timestamp")), F.col("event_time")).otherwise(F.greatest("event_time", "max_valid"))
        timed = timed.withColumn("event_time", event_time)
        if self.counted is not None:
            counts = F.coalesce(self.counted & F.col("event_time").isNotNull(), F.lit(False))
            timed = stream_times(timed.withColumn("counts", counts), F.col("counts"))
            timed = timed.withColumn("stream_time", F.when(F.col("counts"), F.greatest("stream_time", "reached")))
            kept = F.col("counts") & within_grace(F.col("event_time"), F.col("stream_time"), self.size_ms, self.grace_ms)
            timed = timed.withColumn("kept", F.coalesce(kept, F.lit(False)))
        return timed.drop("max_valid", "reached", "counts", "_bkt")

    def save(self, timed: DataFrame, batch_id: int) -> None:
        """Write what the next batch has to know, once this one's results are out."""
        valid = F.when(is_valid_time(F.col("timestamp")), F.col("timestamp"))
        reached = F.col("stream_time") if "stream_time" in timed.columns else F.lit(None).cast("timestamp")
        own = timed.select(*PARTITION, valid.alias("max_valid"), reached.alias("reached"), F.col("offset").alias("last_offset"))
        both = self._state(timed, batch_id).union(own)
        state = both.groupBy(*PARTITION).agg(*[F.max(c).alias(c) for c in ("max_valid", "reached", "last_offset")])
        target = self.own.add(f"{self.folder}/batch_id={batch_id}", batch_id)
        state.coalesce(1).write.mode("overwrite").parquet(target)
        self.own.remove(timed.sparkSession, batch_id - KEPT_STATES)


def start_ordered(
    records: DataFrame,
    checkpoint: str,
    write: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    batches: OrderedBatches | None = None,
) -> StreamingQuery:
    """Run ``write(timed and prepared records, batch id)`` for every micro-batch of a topic."""
    batches = batches or OrderedBatches(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        timed = batches.timed(batch, batch_id, prepare).persist()
        try:
            write(timed, batch_id)
            batches.save(timed, batch_id)
        finally:
            timed.unpersist()

    return records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).start()
