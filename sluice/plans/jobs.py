"""Batch jobs that write their output and return what they wrote.

Each job works in a fresh folder under the session's ``spark.checkpoint.dir``
(a shared folder on a cluster) and returns its output read back from there,
so the written form is what callers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import rules
from sluice.functions.codec import encode_assessment, with_assessment, with_reading
from sluice.operators.ordered import DEFAULT_BUCKET, running_count
from sluice.plans.common import assessments, commits
from sluice.plans.live import _run_folder
from sluice.plans.operations import restart_resume_backlog
from sluice.plans.readings import readings_republish, validation_failures
from sluice.plans.routing import legacy_route_job
from sluice.operators.positions import first_commits, latest_commits
from sluice.sources.topics import ENVELOPE_COLUMNS, distinct_records, from_positions, publish, saved_positions
from sluice.streaming.named import NamedTable, hash_bucket, scan

POSITIONS = "committed_positions"
QUARANTINE_SCHEMA = ("topic STRING, `partition` INT, `offset` BIGINT, key STRING, value STRING, "
                     "`timestamp` TIMESTAMP, reason STRING")


def quarantine_failing_readings(spark: SparkSession, base: str) -> DataFrame:
    """Write every readings record that would stop the classifier to a quarantine folder (with
    its position, raw value and first failing reason) and return the quarantined records."""
    folder = _run_folder(spark, "quarantine")
    (validation_failures(spark, base).select("topic", "partition", "offset", "key", "value", "timestamp", "reason")
        .write.mode("overwrite").parquet(folder))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(folder).select("partition", "offset", "key", "value",
                                                                       "reason")


def publish_valid_readings(spark: SparkSession, base: str) -> DataFrame:
    """Bulk-load the valid readings into a fresh file topic as key plus JSON value (null fields
    omitted), keeping the source position, and return the topic as written."""
    folder = _run_folder(spark, "republished")
    publish(readings_republish(spark, base), folder)
    return spark.read.parquet(folder).select("source_partition", "source_offset", "key", "value", "timestamp")


def record_committed_positions(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Keep the current committed position of every group and partition in a named table, which
    the restart logic reads, and return it."""
    table = NamedTable(spark, folder or _run_folder(spark, "positions"), POSITIONS, hash_bucket("topic", buckets=1))
    group = ["group_id", "topic", "partition"]

    def newest(rows: DataFrame) -> DataFrame:
        last = F.max(F.struct("commit_time", "committed_offset", "commits")).alias("p")
        return rows.groupBy(*group).agg(last).select(*group, "p.committed_offset", "p.commit_time", "p.commits")

    version = table.version()
    table.change(latest_commits(commits(spark, base)), 0 if version is None else version + 1, newest)
    return table.read()


def resume_backlog(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """What each group reads if restarted now, from the positions table in ``folder``; without one,
    the positions are recorded first."""
    if folder is None:
        folder = _run_folder(spark, "restart")
        record_committed_positions(spark, base, folder)
    return restart_resume_backlog(spark, base, scan(spark, folder, POSITIONS))


def read_alert_topic_from_latest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Read the alert topic as a group starting at the latest offset: the start positions (the
    counting group's earliest commit per partition) are saved beside the reader's checkpoint on
    the first start in ``folder`` and reused by later ones."""
    folder = folder or _run_folder(spark, "latest-reader")
    starts = saved_positions(spark, first_commits(commits(spark, base), rules.COUNTER_GROUP), folder)
    recs = assessments(spark, base, [rules.ALERT_TOPIC])
    return distinct_records(from_positions(recs, starts).select(*ENVELOPE_COLUMNS))


def route_legacy(spark: SparkSession, base: str) -> DataFrame:
    """The older routing build as a job: each valid reading appended to its topic (alerts to the
    second topic with the keyless message, safe readings to the standard topic) as key plus JSON
    assessment, invalid records quarantined; returns the routed rows as written."""
    folder = _run_folder(spark, "legacy-route")
    rows = legacy_route_job(spark, base)
    value = encode_assessment(F.col("mac_id"), F.col("facility_name"), F.col("deep_num"),
                              F.col("is_warn"), F.col("warn_message"))
    (rows.select("topic", "key", value.alias("value"), "timestamp", "source_partition", "source_offset",
                 "is_warn", "warn_message")
         .write.mode("overwrite").partitionBy("topic").parquet(f"{folder}/topics"))
    (validation_failures(spark, base).filter(F.col("reason") != "no_time")
        .select("topic", "partition", "offset", "key", "value", "timestamp", "reason")
        .write.mode("overwrite").parquet(f"{folder}/quarantine"))
    return spark.read.parquet(f"{folder}/topics").select(
        "source_partition", "source_offset", "topic", "key", "is_warn", "warn_message", "timestamp")


def migrate_assessments(spark: SparkSession, records: DataFrame, folder: str, threshold=rules.DEFAULT_THRESHOLD) -> DataFrame:
    """Write assessment records anew, each to the topic, with the flag and the message that the
    current rule gives it, and return what was written.

    A record keeps its key, time and partition.  Its new offset is its number among the
    records of its new topic and partition, in the order of the old topics and offsets:
    offset ranges are counted on their own, so there are no gaps and no partition is put
    in order by one task.  ``<folder>/topics/topic=<name>`` can be read as any topic, and
    migrating it again changes nothing but the offsets' origin.  Records without a usable
    depth go to ``<folder>/quarantine``.
    """
    decoded = with_reading(distinct_records(records.select(*ENVELOPE_COLUMNS)))
    (decoded.where(~F.col("is_valid")).select(*ENVELOPE_COLUMNS, "reason")
            .write.parquet(f"{folder}/quarantine"))
    warn = rules.is_alert(F.col("deep_num"), threshold)
    value = encode_assessment(F.col("mac_id"), F.col("facility_name"), F.col("deep_num"), warn, rules.warn_message(F.col("key"), warn))
    routed = decoded.where("is_valid").select(
        rules.route_topic(warn).alias("topic"), "partition", "key", value.alias("value"), "timestamp",
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    ranges = F.struct("source_topic", F.floor(F.col("source_offset") / DEFAULT_BUCKET))
    numbered = running_count(routed, "number", group_cols=["topic", "partition"], order_cols=["source_topic", "source_offset"],
                             sub_bucket=ranges)
    numbered = numbered.withColumn("offset", F.col("number") - 1).drop("number")
    numbered.write.partitionBy("topic").parquet(f"{folder}/topics")
    return spark.read.schema(numbered.schema).parquet(f"{folder}/topics")


def assessment_topics_migration(spark: SparkSession, base: str) -> DataFrame:
    """The assessment history of two classifier builds in one consistent form: right topic, flag
    and message for every record."""
    written = migrate_assessments(spark, assessments(spark, base), _run_folder(spark, "migration"))
    return with_assessment(written).select(
        "source_topic", "source_partition", "source_offset", "topic", "key", "timestamp", "mac_id", "facility_name",
        "deep_num", "is_warn", "warn_message")
