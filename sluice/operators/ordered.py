"""Ordered scans within a topic partition that stay parallel when one partition is huge.

A window over ``(topic, partition)`` alone runs one task per topic partition,
and one partition may hold a third of all records.  These operators split
each partition into fixed ranges of the ordering column ("buckets"):

1. a window per ``(partition, bucket)`` does the exact work inside a range;
2. a tiny per-bucket summary (one row per range) carries what earlier ranges
   contribute, via a window over the summaries;
3. the summary is joined back on ``(partition, bucket)``.  It has one row per
   range (rows / bucket size); adaptive execution broadcasts it when its
   measured size is small and shuffle-joins it otherwise.

The result equals the plain per-partition window, with parallelism bounded by
the number of ranges instead of the number of topic partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 22  # offsets per range: ~4M rows, sorted and spilled by one task


def _bucket(order: Column, width: int) -> Column:
    return F.floor(order / F.lit(width)).cast("long")


def cluster_positions(df: DataFrame, *, partition_cols=("topic", "partition"),
                      order_col: str = "offset", bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Distinct records, hash-clustered by ``(partition, offset range)``.

    One shuffle both removes repeated positions and lays the rows out for the
    ordered operators below, which then add no exchange of their own.  The
    range column ``_bkt`` stays on the result until the caller drops it.
    """
    pcols = list(partition_cols)
    keyed = df.withColumn("_bkt", _bucket(F.col(order_col), bucket))
    return keyed.repartition(*pcols, "_bkt").dropDuplicates([*pcols, "_bkt", order_col])


def running_max(df: DataFrame, value: Column, out: str, *, partition_cols=("topic", "partition"),
                order_col: str = "offset", inclusive: bool = False,
                bucket: int = DEFAULT_BUCKET, summary_from: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same partition whose
    ``order_col`` is lower (``inclusive``: lower or equal).  Nulls are ignored;
    null when no such row has a value.  ``order_col`` must be integral.

    Uses the range column of :func:`cluster_positions` when present.
    ``summary_from`` may name the unshuffled input of ``df``: the per-range
    maxima are then reduced map-side from it (repeated rows do not change a
    maximum) instead of after the shuffle.
    """
    pcols = list(partition_cols)
    had_bucket = "_bkt" in df.columns
    keyed = df if had_bucket else df.withColumn("_bkt", _bucket(F.col(order_col), bucket))
    keyed = keyed.select("*", value.alias("_val"))
    source = keyed if summary_from is None else summary_from.select(
        *pcols, _bucket(F.col(order_col), bucket).alias("_bkt"), value.alias("_val"))
    per_bucket = source.groupBy(*pcols, "_bkt").agg(F.max("_val").alias("_bmax"))
    earlier = Window.partitionBy(*pcols).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*pcols, "_bkt", F.max("_bmax").over(earlier).alias("_carry"))
    upto = 0 if inclusive else -1
    inside = (Window.partitionBy(*pcols, "_bkt").orderBy(order_col)
              .rangeBetween(Window.unboundedPreceding, upto))
    keep = [c for c in df.columns if c != out] + (["_bkt"] if had_bucket else [])
    joined = (keyed.select("*", F.max("_val").over(inside).alias("_local"))
                   .join(carried, [*pcols, "_bkt"], "left"))
    return joined.select(*dict.fromkeys(keep), F.greatest("_local", "_carry").alias(out))


def with_previous(df: DataFrame, cols: list[str], *, partition_cols, order_cols: list[str],
                  bucket_col: Column | None = None, prefix: str = "previous_") -> DataFrame:
    """Add ``previous_<c>`` for each of ``cols``: the value on the row just before,
    in ``order_cols`` order within ``partition_cols`` (null on the first row).

    ``bucket_col`` must be non-decreasing in ``order_cols`` (a coarse cut of the
    first ordering column); rows of one bucket are ordered by one task and the
    first row of a bucket takes the last row of the nearest earlier bucket.
    Without ``bucket_col`` the range column ``_bkt`` of :func:`cluster_positions`
    is used (and kept).
    """
    pcols = list(partition_cols)
    had_bucket = bucket_col is None
    keyed = df if had_bucket else df.withColumn("_bkt", bucket_col)
    within = Window.partitionBy(*pcols, "_bkt").orderBy(*order_cols)
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    last = keyed.groupBy(*pcols, "_bkt").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_last"))
    prev_bucket = Window.partitionBy(*pcols).orderBy("_bkt")
    carried = last.select(*pcols, "_bkt", F.lag("_last").over(prev_bucket).alias("_carry"))
    out = keyed.withColumn("_rn", F.row_number().over(within))
    for c in cols:
        out = out.withColumn(f"_lag_{c}", F.lag(c).over(within))
    out = out.join(carried, [*pcols, "_bkt"], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col("_carry")[c])
                             .otherwise(F.col(f"_lag_{c}")))
    return out.drop("_rn", "_carry", *[f"_lag_{c}" for c in cols], *([] if had_bucket else ["_bkt"]))


def running_count(df: DataFrame, out: str, *, group_cols: list[str], order_cols: list[str],
                  sub_bucket: Column) -> DataFrame:
    """Add ``out`` = 1-based rank of the row within ``group_cols`` in ``order_cols`` order.

    ``sub_bucket`` must be non-decreasing in ``order_cols``; it splits a hot
    group so that each task ranks one sub-range, and earlier sub-ranges
    contribute their row counts through a small prefix-sum table.
    """
    keyed = df.withColumn("_sub", sub_bucket)
    sizes = keyed.groupBy(*group_cols, "_sub").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    carried = sizes.select(*group_cols, "_sub",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group_cols, "_sub").orderBy(*order_cols)
    return (keyed.withColumn("_rank", F.row_number().over(within))
                 .join(carried, [*group_cols, "_sub"], "left")
                 .withColumn(out, (F.col("_before") + F.col("_rank")).cast("long"))
                 .drop("_sub", "_rank", "_before"))


def running_flags(df: DataFrame, flag: Column, out: str, *, group_cols: list[str], order_cols: list[str],
                  sub_bucket: Column) -> DataFrame:
    """Add ``out`` = how many rows before this one in its group have ``flag`` set.

    Rows up to and including the next flagged one share a number, so it tells
    unbroken runs apart.  ``sub_bucket`` splits a hot group as in :func:`running_count`,
    and a run goes on across the cuts.
    """
    keyed = df.withColumn("_sub", sub_bucket).withColumn("_flag", F.coalesce(flag, F.lit(False)).cast("long"))
    sizes = keyed.groupBy(*group_cols, "_sub").agg(F.sum("_flag").alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    carried = sizes.select(*group_cols, "_sub", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group_cols, "_sub").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.withColumn("_own", F.coalesce(F.sum("_flag").over(within), F.lit(0)))
                 .join(carried, [*group_cols, "_sub"], "left")
                 .withColumn(out, F.col("_before") + F.col("_own"))
                 .drop("_sub", "_flag", "_own", "_before"))
