"""The named window-count table of the counting job.

Layout under the table folder::

    changes/batch_id=<n>/   changed totals emitted by micro-batch n

Each micro-batch overwrites its own ``batch_id`` folder, so re-running a
batch after a restart writes the same rows again and leaves the table
unchanged.  Readers resolve the latest total per key and window with
``max_by(cnt, batch_id)`` over the committed batches, so the table is readable
while the job runs.  Totals replace earlier totals; they never add up.
:meth:`CountStore.compact` folds the batches into one snapshot and applies a
retention limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["key", "window_start"]
COLUMNS = ["key", "window_start", "window_end", "cnt"]
SCHEMA = "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, cnt BIGINT, batch_id BIGINT"


def children(spark: SparkSession, folder: str, name: str) -> list[tuple[int, ...]]:
    """Numbers of the finished ``<name>=<n>`` or ``<name>=<n>.<m>`` sub-folders of ``folder``, sorted."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        child = status.getPath().getName()
        if status.isDirectory() and child.startswith(name + "="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(tuple(int(n) for n in child.split("=", 1)[1].split(".")))
    return sorted(ids)


def child_ids(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Ids of the finished ``<name>=<id>`` sub-folders of ``folder``, sorted."""
    return [number[0] for number in children(spark, folder, name)]


class CountStore:
    """Latest total per key and window, kept as per-batch change sets in a shared folder.

    ``snapshots/upto=<n>.<m>/`` holds the whole table as of batch ``n``, written by the
    ``m``-th :meth:`compact` for that batch; reads start from the newest snapshot and
    apply the change sets of later batches.

    With ``combine="latest"`` a change set holds new totals, which replace
    earlier ones (a streaming aggregation in update mode emits these).  With
    ``combine="sum"`` a change set holds the counts a batch added, which sum
    up (a job counting each batch on its own emits these).  Either way a
    re-run batch overwrites its own change set, so nothing is counted twice.
    """

    def __init__(self, path: str, combine: str = "latest"):
        if combine not in ("latest", "sum"):
            raise ValueError("combine must be 'latest' or 'sum'")
        self.path = path.rstrip("/")
        self.combine = combine

    @property
    def changes(self) -> str:
        return f"{self.path}/changes"

    @property
    def snapshots(self) -> str:
        return f"{self.path}/snapshots"

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Merge the changed totals of one micro-batch (idempotent per ``batch_id``)."""
        (changed.select(*COLUMNS).write.mode("overwrite")
                .parquet(f"{self.changes}/batch_id={int(batch_id)}"))

    def last_batch(self, spark: SparkSession) -> int | None:
        """The latest batch that the table holds (None: no batch yet)."""
        return max((n[0] for n in children(spark, self.changes, "batch_id") + children(spark, self.snapshots, "upto")),
                   default=None)

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The table: one row per key and window with its latest total, as of batch ``upto`` if given."""
        snaps = [s for s in children(spark, self.snapshots, "upto") if upto is None or s[0] <= upto]
        base_id = snaps[-1][0] if snaps else -1
        batches = [b for b, in children(spark, self.changes, "batch_id")
                   if b > base_id and (upto is None or b <= upto)]
        parts = []
        if snaps:
            parts.append(spark.read.schema(", ".join(SCHEMA.split(", ")[:4]))
                         .parquet(f"{self.snapshots}/upto={'.'.join(map(str, snaps[-1]))}").withColumn("batch_id", F.lit(base_id)))
        if batches:
            paths = [f"{self.changes}/batch_id={b}" for b in batches]
            parts.append(spark.read.schema(SCHEMA).option("basePath", self.changes).parquet(*paths))
        if not parts:
            return spark.createDataFrame([], ", ".join(SCHEMA.split(", ")[:4]))
        raw = parts[0]
        for extra in parts[1:]:
            raw = raw.unionByName(extra)
        if self.combine == "sum":
            return raw.groupBy(*KEY).agg(F.max("window_end").alias("window_end"),
                                         F.sum("cnt").cast("long").alias("cnt")).select(*COLUMNS)
        latest = raw.groupBy(*KEY).agg(F.max_by(F.struct("window_end", "cnt"), "batch_id").alias("v"))
        return latest.select("key", "window_start", "v.window_end", "v.cnt")

    def compact(self, spark: SparkSession, upto: int | None = None, retention_ms: int | None = None,
                stream_time=None) -> None:
        """Rewrite the table as one snapshot as of batch ``upto`` (by default the last one), dropping
        windows that start at or before ``stream_time - retention_ms`` when both are given.

        Readers switch to the snapshot once it is complete; change sets of
        later batches still apply on top of it.  No earlier snapshot is
        overwritten, as the new one is made from it.
        """
        if upto is None:
            upto = self.last_batch(spark)
        if upto is None:
            return
        snaps = children(spark, self.snapshots, "upto")
        if snaps and snaps[-1][0] > upto:
            raise ValueError(f"the table is already compacted up to batch {snaps[-1][0]}")
        table = self.read(spark, upto)
        if retention_ms is not None and stream_time is not None:
            cutoff = F.lit(stream_time).cast("timestamp") - F.expr(f"INTERVAL {int(retention_ms)} MILLISECONDS")
            table = table.filter(F.col("window_start") > cutoff)
        number = 1 + sum(s[0] == upto for s in snaps)
        table.select(*COLUMNS).write.mode("overwrite").parquet(f"{self.snapshots}/upto={int(upto)}.{number}")
