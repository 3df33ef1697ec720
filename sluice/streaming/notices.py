"""Alert messages to people: one for a station, then none until a quiet period has passed.

Whether an alert is sent depends on the last one sent before it, so a station's alerts
are passed through in order.  They are first added up to one narrow row for each moment
of polling, then sorted by Spark, and a task reads them in small batches: it holds one of
these at a time, however many alerts a station has, and jumps from one sent alert to the next.

The last alert sent for each station lies in a named table.  A micro-batch that runs again
after a restart starts from the table as it was before, and overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.codec import with_assessment
from sluice.sources.topics import ENVELOPE_SCHEMA, distinct_records
from sluice.streaming.jobs import HOUR_MS, with_poll_time
from sluice.streaming.named import NamedTable, hash_bucket
from sluice.streaming.ordered import OrderedBatches

DEFAULT_QUIET_MS = 6 * HOUR_MS
TOPIC, LAST = "level-notifications", "last_notices"
SENT = "key STRING, at BIGINT, `partition` INT, `offset` BIGINT"
DECIDED = f"{SENT}, held_back BIGINT, is_new BOOLEAN"


def choose(batches: Iterator[pa.RecordBatch], quiet: int) -> Iterator[pa.RecordBatch]:
    """The alerts to send, and how many are held back after each, from rows in order of key and time.

    A row stands for ``alerts`` alerts at one time ``at``, the first of them at ``partition``
    and ``offset``; ``last_...`` tell what was sent for the key before.  That one comes out
    too, with ``is_new`` false, if further alerts are held back after it.
    """
    key, sent, held, is_new = None, None, 0, False

    def closed() -> list[tuple]:
        return [(key, *sent, held, is_new)] if sent and (is_new or held) else []

    for batch in batches:
        if not batch.num_rows:
            continue
        out, keys = [], batch["key"]
        changes = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)) + 1
        at, partition, offset, alerts = (batch[c].to_numpy() for c in ("at", "partition", "offset", "alerts"))
        for i, end in zip([0, *changes], [*changes, len(at)], strict=True):
            if keys[i].as_py() != key:
                out += closed()
                last = [batch[f"last_{c}"][i].as_py() for c in ("at", "partition", "offset")]
                key, sent, held, is_new = keys[i].as_py(), None if last[0] is None else tuple(last), 0, False
            while i < end:
                found = i + int(np.searchsorted(at[i:end], sent[0] + quiet)) if sent else i
                held += int(alerts[i:found].sum())
                if found < end:
                    out += closed()
                    sent, held, is_new = (int(at[found]), int(partition[found]), int(offset[found])), int(alerts[found]) - 1, True
                i = found + 1
        yield _rows(out)
    yield _rows(closed())


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = {"key": pa.string(), "at": pa.int64(), "partition": pa.int32(), "offset": pa.int64(), "held_back": pa.int64(), "is_new": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))


class Notices:
    """The notices of one alert topic, kept in ``folder``: a topic of sent alerts, and the numbers held back."""

    def __init__(self, spark: SparkSession, folder: str, quiet_ms: int = DEFAULT_QUIET_MS):
        self.spark, self.folder, self.quiet = spark, folder, quiet_ms * 1000
        self.last = NamedTable(spark, folder, LAST, hash_bucket("key"))
        self.checkpoint = f"{folder}/checkpoint"
        self.batches = OrderedBatches(self.checkpoint)

    def start(self, records: DataFrame, polls: DataFrame) -> StreamingQuery:
        """Decide on a stream of assessment records, in the order in which ``polls`` first has them.

        An alert that was polled before one already sent for its station is held back.
        Records that were never polled are left out.
        """
        def handle(batch: DataFrame, batch_id: int) -> None:
            fresh = distinct_records(self.batches.fresh(batch, batch_id)).persist()
            warned = with_assessment(fresh).where("is_warn and key is not null").select(*batch.columns)
            self._add(with_poll_time(warned, polls).persist(), batch_id)
            self.batches.save(fresh, batch_id)
            fresh.unpersist()

        return records.writeStream.foreachBatch(handle).option("checkpointLocation", self.checkpoint).start()

    def _add(self, alerts: DataFrame, batch_id: int) -> None:
        known = self.last.version(batch_id) is not None
        last = self.last.read(below=batch_id) if known else self.spark.createDataFrame([], SENT)
        moments = alerts.groupBy("key", F.unix_micros("polled_at").alias("at")).agg(
            F.min(F.struct("partition", "offset")).alias("first"), F.count("*").alias("alerts"))
        rows = moments.select("key", "at", "first.partition", "first.offset", "alerts").join(
            last.select("key", *[F.col(c).alias(f"last_{c}") for c in ("at", "partition", "offset")]), "key", "left")
        quiet = self.quiet
        decided = rows.repartition("key").sortWithinPartitions("key", "at").mapInArrow(lambda b: choose(b, quiet), DECIDED).persist()
        new = decided.where("is_new")
        sent = alerts.drop("timestamp").join(new.select("partition", "offset", F.timestamp_micros("at").alias("timestamp")), ["partition", "offset"])
        (sent.select("key", "value", F.lit(TOPIC).alias("topic"), "partition", "offset", "timestamp")
             .write.mode("overwrite").parquet(f"{self.folder}/{TOPIC}/batch_id={batch_id}"))
        decided.select("partition", "offset", "held_back").write.mode("overwrite").parquet(f"{self.folder}/held_back/batch_id={batch_id}")
        newest = lambda found: found.groupBy("key").agg(F.max(F.struct("at", "partition", "offset")).alias("r")).select("key", "r.*")
        self.last.change(newest(new), batch_id, newest)
        decided.unpersist()
        alerts.unpersist()

    def read(self) -> DataFrame:
        """Every sent alert with the number held back after it, also while the job runs."""
        sent = self.spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{self.folder}/{TOPIC}")
        held = self.spark.read.schema("`partition` INT, `offset` BIGINT, held_back BIGINT").parquet(f"{self.folder}/held_back")
        held = held.groupBy("partition", "offset").agg(F.sum("held_back").alias("held_back"))
        return with_assessment(sent).join(held, ["partition", "offset"]).select(
            "partition", "offset", "key", F.col("timestamp").alias("sent_at"), "warn_message", "held_back")
