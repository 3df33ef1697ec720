"""Operational queries over the topic dumps and consumer bookkeeping: partition summaries,
offset gaps, redelivery, committed positions, lag and restart backlogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.operators.ordered import cluster_positions, with_previous
from sluice.operators.positions import first_commits, latest_commits
from sluice.plans.common import assessments, commits, consumed, messages
from sluice.sources.topics import (ENVELOPE_COLUMNS, distinct_records, from_positions, is_valid_time,
                                   with_positions)

GAP_BUCKET = 1 << 22     # offsets per range when ordering one partition's offsets
COMMIT_BUCKET_US = 86_400_000_000  # one day of commits per range


def all_records(spark: SparkSession, base: str) -> DataFrame:
    """Both topic dumps as one envelope table."""
    return messages(spark, base).unionByName(assessments(spark, base))


def topic_partition_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offset range, distinct records, repeated rows, invalid times, time range."""
    rows = all_records(spark, base).select("topic", "partition", "offset", "timestamp")
    per_record = (rows.groupBy("topic", "partition", "offset")
                      .agg(F.count(F.lit(1)).alias("copies"), F.first("timestamp").alias("timestamp")))
    valid = is_valid_time(F.col("timestamp"))
    return (per_record.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
                 F.count(F.when(~valid, 1)).alias("invalid_times"),
                 F.min(F.when(valid, F.col("timestamp"))).alias("min_time"),
                 F.max(F.when(valid, F.col("timestamp"))).alias("max_time"))
            .select("topic", "partition", "first_offset", "last_offset",
                    (F.col("last_offset") + 1).alias("end_offset"), "records", "repeated_rows",
                    "invalid_times", "min_time", "max_time"))


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Holes between consecutive offsets of each topic partition, with the number missing."""
    offsets = cluster_positions(all_records(spark, base).select("topic", "partition", "offset"),
                                bucket=GAP_BUCKET)
    df = with_previous(offsets, ["offset"], partition_cols=["topic", "partition"], order_cols=["offset"])
    df = df.filter(F.col("previous_offset").isNotNull() & (F.col("offset") - F.col("previous_offset") > 1))
    return df.select("topic", "partition", F.col("previous_offset").alias("after_offset"),
                     F.col("offset").alias("before_offset"),
                     (F.col("offset") - F.col("previous_offset") - 1).alias("missing"))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered more than once: equal key, value and time at several offsets of a partition."""
    df = all_records(spark, base).select("topic", "partition", "offset", "key", "value", "timestamp")
    groups = (df.groupBy("topic", "partition", "key", "value", "timestamp")
                .agg(F.count_distinct("offset").alias("copies"), F.min("offset").alias("first_offset")))
    return groups.filter(F.col("copies") >= 2).select("topic", "partition", "first_offset", "key", "copies")


def committed_positions(spark: SparkSession, base: str) -> DataFrame:
    """The current committed position of every group in every partition it has committed."""
    return latest_commits(commits(spark, base))


def _group_records(spark, base) -> DataFrame:
    """Records of every topic (repeats kept), tagged with the group that reads it."""
    recs = all_records(spark, base).select(*ENVELOPE_COLUMNS)
    pairs = [(g, t) for g, t in rules.GROUP_TOPICS.items()]
    mapping = F.create_map(*[F.lit(x) for pair in [(t, g) for g, t in pairs] for x in pair])
    return recs.withColumn("group_id", mapping[F.col("topic")]).filter(F.col("group_id").isNotNull())


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Records each group still has to read in each committed partition of its topic."""
    positions = latest_commits(commits(spark, base)).select("group_id", "topic", "partition",
                                                            "committed_offset")
    recs = distinct_records(_group_records(spark, base).select("group_id", "topic", "partition", "offset"))
    joined = with_positions(recs, positions, ["group_id", "topic", "partition"])
    return (joined.groupBy("group_id", "topic", "partition", "committed_offset")
                  .agg((F.max("offset") + 1).alias("end_offset"),
                       F.count(F.when(F.col("offset") >= F.col("committed_offset"), 1)).alias("lag_records"))
                  .select("group_id", "topic", "partition", "committed_offset", "end_offset", "lag_records"))


def restart_resume_backlog(spark: SparkSession, base: str, positions: DataFrame | None = None) -> DataFrame:
    """What each group reads if restarted now: records at or after its last committed position.

    The classifier starts at a partition's first record when it has no commit
    there; the counting groups read nothing without a commit.  ``positions`` may be a saved
    table of committed positions; by default they are read off the commit log.
    """
    saved = positions if positions is not None else latest_commits(commits(spark, base))
    positions = saved.select(
        "group_id", "topic", "partition", F.col("committed_offset").alias("start_offset"))
    recs = _group_records(spark, base)
    joined = with_positions(recs, positions, ["group_id", "topic", "partition"], "left")
    from_start = (F.col("group_id") == rules.CLASSIFIER_GROUP) & F.col("start_offset").isNull()
    keep = from_start | (F.col("offset") >= F.col("start_offset"))
    backlog = joined.filter(keep).select("group_id", "topic", "partition", "offset", "key", "value", "timestamp")
    return distinct_records(backlog)


def reprocessed_records(spark: SparkSession, base: str) -> DataFrame:
    """Records a counting group consumed more than once, with first and last consumption."""
    return (consumed(spark, base).groupBy("group_id", "topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("times_consumed"),
                 F.min("consumed_at").alias("first_consumed_at"),
                 F.max("consumed_at").alias("last_consumed_at"))
            .filter(F.col("times_consumed") >= 2))


def offset_reset_events(spark: SparkSession, base: str) -> DataFrame:
    """Commits where a group's position moved backwards from the commit just before it."""
    group = ["group_id", "topic", "partition"]
    bucket = F.floor(F.unix_micros("commit_time") / F.lit(COMMIT_BUCKET_US)).cast("long")
    raw = commits(spark, base)
    # One shuffle by (group, partition, day of commit) serves the dedup and the ordered scan.
    df = (raw.withColumn("_bkt", bucket).repartition(*group, "_bkt")
             .dropDuplicates([*raw.columns, "_bkt"]))
    df = with_previous(df, ["committed_offset"], partition_cols=group,
                       order_cols=["commit_time", "committed_offset"])
    return (df.filter(F.col("committed_offset") < F.col("previous_committed_offset"))
              .select("group_id", "topic", "partition", "commit_time",
                      F.col("previous_committed_offset").alias("previous_offset"), "committed_offset"))


def start_positions(spark: SparkSession, base: str, group_id: str = rules.COUNTER_GROUP) -> DataFrame:
    """Where a group that starts at the latest offset began in each partition."""
    return first_commits(commits(spark, base), group_id)


def latest_start_read(spark: SparkSession, base: str) -> DataFrame:
    """The alert topic as a group starting at the latest offset reads it: the backlog present at
    its first start is skipped."""
    recs = assessments(spark, base, [rules.ALERT_TOPIC])
    return distinct_records(from_positions(recs, start_positions(spark, base)).select(*ENVELOPE_COLUMNS))


def stuck_sensor_report(spark: SparkSession, base: str) -> DataFrame:
    """Runs of identical assessment values resent at consecutive offsets of a partition.

    A stuck sensor keeps sending the same payload; on the assessment topics
    this shows as consecutive records (in offset order within a topic
    partition) with the same non-null value.  One row per run of two or more
    records: its offset and time range, record count and the key of its first
    record.  Invalid times are left out of the range.

    Runs are found without a per-partition window: the previous record comes
    from :func:`with_previous` and the run start is a running maximum over
    offset ranges, both of which split a large partition across tasks.
    """
    from sluice.operators.ordered import running_max
    recs = cluster_positions(assessments(spark, base).select("topic", "partition", "offset", "key", "value",
                                                             "timestamp"))
    recs = with_previous(recs, ["value"], partition_cols=["topic", "partition"], order_cols=["offset"])
    time = F.when(is_valid_time(F.col("timestamp")), F.col("timestamp"))
    starts = F.col("value").isNull() | ~F.col("value").eqNullSafe(F.col("previous_value"))
    runs = running_max(recs, F.when(starts, F.col("offset")), "run_start", inclusive=True)
    return (runs.filter(F.col("value").isNotNull())
                .groupBy("topic", "partition", "run_start")
                .agg(F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("records"),
                     F.min_by("key", "offset").alias("key"), F.min(time).alias("first_time"),
                     F.max(time).alias("last_time"))
                .filter(F.col("records") >= 2)
                .select("topic", "partition", F.col("run_start").alias("first_offset"), "last_offset", "key",
                        "records", "first_time", "last_time"))
