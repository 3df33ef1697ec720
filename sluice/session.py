"""Session settings the jobs rely on, and the shared work folder.

The jobs do not need a special session, but three settings matter:

* ``spark.sql.session.timeZone=UTC`` so printed times are UTC (results are
  computed from epoch values and do not depend on it);
* adaptive execution, so joins against small per-partition tables become
  broadcast joins only when their measured size is below the threshold, and
  skewed shuffle partitions are split;
* ``spark.checkpoint.dir``: a shared folder (HDFS, S3, ...) where jobs keep
  stream checkpoints, count tables and lineage cuts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime-measured size below which AQE turns a shuffle join into a broadcast.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "sluice", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialise tables or checkpoints put them under this folder, so
    that every executor (and a restarted job) sees them.  It is read from the
    session.  Only a local-mode session without one gets a fresh scratch
    folder (there the machine is the whole cluster); on a cluster an unset
    folder is an error rather than a machine-local guess.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-work-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return path.rstrip("/")
