"""Record time: repair of invalid times, stream time, and the lateness rule of windowed counts.

* **Repair.**  A record time before 1970 is invalid (producers write -1 ms
  when they have none).  It is replaced by the greatest valid time at a lower
  offset of the same topic partition (the maximum, not the previous value), or
  null when there is none.
* **Stream time** of a record is the greatest time among the counted records
  of its partition at offsets up to its own.
* **Lateness.**  A record still counts while its window's end is later than
  stream time minus the grace period; by default grace is one day minus the
  window size, the window store's default retention.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.ordered import DEFAULT_BUCKET, running_max
from sluice.sources.topics import is_valid_time

DAY_MS = 86_400_000
DEFAULT_WINDOW_MS = 5_000
DEFAULT_GRACE_MS = DAY_MS - DEFAULT_WINDOW_MS


def repair_times(df: DataFrame, time_col: str = "timestamp", out: str = "event_time", *,
                 bucket: int = DEFAULT_BUCKET, summary_from: DataFrame | None = None) -> DataFrame:
    """Add ``out``: ``time_col`` when valid, else the greatest valid time at a lower
    offset of the same ``(topic, partition)``, else null.

    ``df`` must hold one row per record position (repeats removed) and every
    record of the partitions involved, whatever its content.
    """
    valid = is_valid_time(F.col(time_col))
    with_prior = running_max(df, F.when(valid, F.col(time_col)), "_prior_valid", bucket=bucket,
                             summary_from=summary_from)
    keep = [c for c in with_prior.columns if c not in ("_prior_valid", out)]
    return with_prior.select(*keep, F.when(valid, F.col(time_col)).otherwise(F.col("_prior_valid")).alias(out))


def stream_times(df: DataFrame, counted: Column, time_col: str = "event_time",
                 out: str = "stream_time", *, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out``: the greatest ``time_col`` among ``counted`` rows of the same
    partition at offsets up to and including the row's own."""
    return running_max(df, F.when(counted, F.col(time_col)), out, inclusive=True, bucket=bucket)


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch (independent of the session time zone)."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long")


def tumbling_start_ms(ts: Column, size_ms: int) -> Column:
    """Epoch-aligned start of the tumbling window of ``size_ms`` holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(1000 * size_ms)).cast("long") * F.lit(size_ms)


def within_grace(event_time: Column, stream_time: Column, size_ms: int = DEFAULT_WINDOW_MS,
                 grace_ms: int = DEFAULT_GRACE_MS) -> Column:
    """True while the record's tumbling window ends after ``stream_time - grace``."""
    window_end = tumbling_start_ms(event_time, size_ms) + F.lit(size_ms)
    return window_end > epoch_ms(stream_time) - F.lit(grace_ms)


def stamp_processing_time(df: DataFrame, clock: Column | None = None,
                          out: str = "processing_time") -> DataFrame:
    """Stamp records with the time they are processed.

    Without ``clock`` this is the wall clock of the query (fixed per
    micro-batch in streaming); with a column, e.g. the time a consumer polled
    the record, the stamp is reproducible.
    """
    return df.withColumn(out, F.current_timestamp() if clock is None else clock)
