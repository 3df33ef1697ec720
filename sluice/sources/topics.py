"""Topics: partitioned logs of keyed records, read and written as Spark tables.

A topic dump is a Parquet table with the fixed envelope schema below (the same
columns Spark's Kafka source exposes, with the value already decoded to text).
Readers always declare this schema; nothing is inferred.  A record is
identified by ``(topic, partition, offset)``; rows repeating a position are
copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = ("key STRING, value STRING, topic STRING, `partition` INT, "
                   "`offset` BIGINT, `timestamp` TIMESTAMP")
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
POSITION = ["topic", "partition", "offset"]
POSITION_PARTS = 64
#: Size of the files that a micro-batch takes from a table, unless the caller says otherwise.
BATCH_BYTES = 64 << 30

CONSUMED_SCHEMA = ("group_id STRING, topic STRING, `partition` INT, `offset` BIGINT, "
                   "consumed_at TIMESTAMP")
COMMITS_SCHEMA = ("group_id STRING, topic STRING, `partition` INT, committed_offset BIGINT, "
                  "commit_time TIMESTAMP, metadata STRING")

POLLS_SCHEMA = ("group_id STRING, topic STRING, `partition` INT, `offset` BIGINT, "
                "consumed_at TIMESTAMP, flushed_at TIMESTAMP")


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a batch source that yields fewer splits than the cluster has cores.

    A dump written as one large row group is read by one task, which would
    then decode every JSON value alone.  Large inputs have a split per block
    and pass through unchanged, so no shuffle is added where parallelism
    already exists.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df._jdf.rdd().getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_topic(spark: SparkSession, path: str, topics: list[str] | str | None = None) -> DataFrame:
    """Read a topic dump with the declared envelope schema (batch, earliest offset).

    ``topics`` keeps only those topics; the filter reaches the Parquet scan.
    """
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    if topics is not None:
        topics = [topics] if isinstance(topics, str) else list(topics)
        df = df.filter(F.col("topic").isin(topics))
    return spread(df)


def read_topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a file topic as a stream from its earliest record.

    File sources start with every file already present (the earliest offset);
    the checkpoint of the writing query records which files were processed, so
    a restart resumes where it stopped.  ``file_glob`` selects one table among
    several in the same folder.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, base: str, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A table of ``base`` as a stream of its own files, which may be one or a folder of them.

    Nothing is copied; ``max_bytes_per_trigger`` bounds a micro-batch.
    """
    # A file source takes one file only by way of a pattern; this one has no other match.
    path = table_path(base, name)
    return read_topic_stream(spark, f"{path[:-1]}[{path[-1]}]", max_bytes_per_trigger=max_bytes_per_trigger)


def read_consumed(spark: SparkSession, path: str, group_id: str | None = None,
                  topic: str | None = None) -> DataFrame:
    """Read the consumption log of the consumer groups (one row per poll of a record)."""
    df = spark.read.schema(CONSUMED_SCHEMA).parquet(path)
    if group_id is not None:
        df = df.filter(F.col("group_id") == group_id)
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return spread(df)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed-offset log of the consumer groups."""
    return spark.read.schema(COMMITS_SCHEMA).parquet(path)


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read the classifier's log: when each reading was polled, and when its output was confirmed."""
    return spark.read.schema(POLLS_SCHEMA).parquet(path)


def distinct_records(df: DataFrame, position: list[str] | None = None) -> DataFrame:
    """One row per record position; repeated rows of a position are identical copies.

    Select only the columns you need before calling it: the shuffle carries
    every remaining column.
    """
    return df.dropDuplicates(position or POSITION)


def is_valid_time(ts: Column) -> Column:
    """A record time is valid from the epoch (1970-01-01T00:00:00Z) on; earlier values, such
    as the -1 ms producers write when they have no time, mark a missing time.  Compared on
    epoch microseconds, so the session time zone plays no part."""
    return F.unix_micros(ts) >= F.lit(0)


def with_positions(records: DataFrame, positions: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``records`` joined with one row of ``positions`` per ``keys`` (partitions of a topic).

    Positions are repeated for each of ``POSITION_PARTS`` parts of the offsets, so that
    a busy partition is spread over as many tasks when the join shuffles.
    """
    part = F.pmod("offset", F.lit(POSITION_PARTS)).cast("int")
    repeated = positions.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(POSITION_PARTS - 1))))
    return records.withColumn("_part", part).join(repeated, [*keys, "_part"], how).drop("_part")


def from_positions(records: DataFrame, positions: DataFrame, offset_col: str = "start_offset",
                   keep_unpositioned: bool = False) -> DataFrame:
    """Records at or after a per-partition position.

    ``positions`` has ``topic, partition`` and ``offset_col`` (one row per
    partition, a few thousand rows at most); partitions without a position are
    dropped, or kept whole when ``keep_unpositioned``.
    """
    how = "left" if keep_unpositioned else "inner"
    joined = with_positions(records, positions.select("topic", "partition", offset_col),
                            ["topic", "partition"], how)
    cond = F.col("offset") >= F.col(offset_col)
    if keep_unpositioned:
        cond = F.col(offset_col).isNull() | cond
    return joined.filter(cond).drop(offset_col)


def write_topic(df: DataFrame, path: str, mode: str = "append",
                partition_by: list[str] | None = None) -> None:
    """Write records to a file topic (Parquet) as key plus value with any extra columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def saved_positions(spark: SparkSession, positions: DataFrame, checkpoint: str) -> DataFrame:
    """Start positions fixed at a reader's first start and reused on every restart.

    The first call writes ``positions`` to ``<checkpoint>/start_positions``;
    later calls read that copy back and ignore ``positions``, so a restarted
    "latest offset" reader keeps the starting point of its first run.
    """
    path = f"{checkpoint.rstrip('/')}/start_positions"
    if not _exists(spark, f"{path}/_SUCCESS"):
        positions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_topic_latest_stream(spark: SparkSession, folder: str, positions: DataFrame, checkpoint: str,
                             file_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic stream that skips the backlog present at the reader's first start.

    ``positions`` holds ``topic, partition, start_offset`` (one row per
    partition); it is saved beside ``checkpoint`` on the first start and the
    saved copy is used after restarts.  Partitions without a position give no
    rows.  The positions table is joined to each micro-batch as a static table.
    """
    starts = saved_positions(spark, positions, checkpoint)
    return from_positions(read_topic_stream(spark, folder, file_glob, max_files_per_trigger), starts)


def publish(df: DataFrame, path: str, mode: str = "append") -> None:
    """Bulk-load records into a file topic as key plus JSON value, keeping any source-position
    and time columns present (``source_partition``, ``source_offset``, ``timestamp``)."""
    keep = [c for c in ["key", "value", "timestamp", "source_partition", "source_offset"] if c in df.columns]
    write_topic(df.select(*keep), path, mode=mode)
