"""A table keyed by record position, loaded by insert-only merges.

Each load writes only the rows whose ``(topic, partition, offset)`` is not yet
in the table, into its own ``load=<n>`` folder (overwritten when a load is
re-run), so redelivered records and repeated loads never create a second row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.streaming.store import child_ids

POSITION = ["topic", "partition", "offset"]


class PositionTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _loads(self, spark: SparkSession, below: int | None = None) -> list[int]:
        ids = child_ids(spark, self.path, "load")
        return [i for i in ids if below is None or i < below]

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame | None:
        """The table (loads before ``below`` only, when given); None when nothing is loaded."""
        loads = self._loads(spark, below)
        if not loads:
            return None
        return spark.read.parquet(*[f"{self.path}/load={i}" for i in loads])

    def merge(self, spark: SparkSession, batch: DataFrame, load_id: int) -> None:
        """Insert the rows of ``batch`` at positions the earlier loads do not hold."""
        fresh = batch.dropDuplicates(POSITION)
        existing = self.read(spark, below=load_id)
        if existing is not None:
            # Only the batch's own offsets are compared; the bounds reach the table's scan.
            low, high = fresh.agg(F.min("offset"), F.max("offset")).first()
            existing = existing.where(F.col("offset").between(low, high)) if low is not None else existing.limit(0)
            fresh = fresh.join(existing.select(*POSITION), POSITION, "left_anti")
        fresh.write.mode("overwrite").parquet(f"{self.path}/load={load_id}")
