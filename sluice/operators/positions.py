"""Consumer-group positions: latest and first commits, resume points, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def latest_commits(commits: DataFrame) -> DataFrame:
    """Current position per group, topic and partition: the commit with the greatest
    ``commit_time`` (ties: greatest offset), plus the number of distinct commits.

    The latest commit is a ``max`` over ``(commit_time, committed_offset)``
    structs, which aggregates partially on the map side.
    """
    distinct = commits.dropDuplicates()
    return (distinct.groupBy("group_id", "topic", "partition")
            .agg(F.max(F.struct("commit_time", "committed_offset")).alias("_last"),
                 F.count(F.lit(1)).alias("commits"))
            .select("group_id", "topic", "partition", F.col("_last.committed_offset").alias("committed_offset"),
                    F.col("_last.commit_time").alias("commit_time"), "commits"))


def first_commits(commits: DataFrame, group_id: str) -> DataFrame:
    """Start position per partition for a group starting at the latest offset: the offset of
    its earliest commit (least ``commit_time``; ties: least offset)."""
    return (commits.filter(F.col("group_id") == group_id)
            .groupBy("topic", "partition")
            .agg(F.min(F.struct("commit_time", "committed_offset")).alias("_first"))
            .select("topic", "partition", F.col("_first.committed_offset").alias("start_offset")))
