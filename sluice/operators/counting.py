"""Grouped and windowed counts.

Windows are epoch-aligned ``[start, end)`` intervals; a hopping window of
``size`` advancing by ``advance`` puts a record into every window that
contains it.  Null keys are dropped before grouping, as a stream processor's
``groupBy`` does.  Counting uses partial aggregation, so a hot key is reduced
on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def window_column(time_col: str, size_ms: int, advance_ms: int | None = None) -> Column:
    """Spark window struct for tumbling (``advance_ms`` None or equal) or hopping windows."""
    if advance_ms is None or advance_ms == size_ms:
        return F.window(time_col, _interval(size_ms))
    if not 0 < advance_ms <= size_ms:
        raise ValueError("window advance must satisfy 0 < advance <= size")
    return F.window(time_col, _interval(size_ms), _interval(advance_ms))


def keyed(df: DataFrame, key_col: str = "key") -> DataFrame:
    """Drop rows whose grouping key is null; empty and padded keys are kept as their own keys."""
    return df.filter(F.col(key_col).isNotNull())


def count_per_key(df: DataFrame, key_col: str = "key") -> DataFrame:
    """Rows per non-null key: ``key, cnt``."""
    return keyed(df, key_col).groupBy(key_col).agg(F.count(F.lit(1)).alias("cnt"))


def count_windows(df: DataFrame, group_cols: list[str], time_col: str, size_ms: int,
                  advance_ms: int | None = None) -> DataFrame:
    """Rows per group and window: ``*group_cols, window_start, window_end, cnt``.

    Rows with a null time are not counted.  Group columns compare with nulls
    equal (drop null keys first with :func:`keyed` where required).
    """
    timed = df.filter(F.col(time_col).isNotNull())
    counts = (timed.groupBy(*group_cols, window_column(time_col, size_ms, advance_ms).alias("w"))
                   .agg(F.count(F.lit(1)).alias("cnt")))
    return counts.select(*group_cols, F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "cnt")


def count_key_windows(df: DataFrame, time_col: str, size_ms: int, advance_ms: int | None = None,
                      key_col: str = "key") -> DataFrame:
    """Counts per non-null key and window: ``key, window_start, window_end, cnt``."""
    return count_windows(keyed(df, key_col), [key_col], time_col, size_ms, advance_ms)


def window_key_text(key: Column, start: Column, end: Column) -> Column:
    """Printable windowed key ``[key@startMs/endMs]`` with whole epoch milliseconds."""
    return F.format_string("[%s@%d/%d]", key, F.unix_millis(start), F.unix_millis(end))


def change_log_line(label: str, key: Column, start: Column, end: Column, cnt: Column) -> Column:
    """One printed count change: ``[label]: [key@startMs/endMs], cnt``."""
    return F.format_string("[%s]: %s, %d", F.lit(label), window_key_text(key, start, end), cnt)


def scan_line(key: Column, cnt: Column) -> Column:
    """Line of the interactive store scan: ``Count for<key>:<cnt>`` (no space before the key)."""
    return F.concat(F.lit("Count for"), F.coalesce(key, F.lit("null")), F.lit(":"), cnt.cast("string"))
