"""Window edges, time repair, lateness and the ordered operators against brute force."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from sluice.operators.counting import count_key_windows
from sluice.operators.ordered import cluster_positions, running_count, running_max, with_previous
from sluice.operators.timing import repair_times, within_grace
from sluice.plans import alert_counts

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(ms: int) -> datetime:
    return T0 + timedelta(milliseconds=ms)


def _ms(ts) -> int:
    return int((ts.replace(tzinfo=timezone.utc) - T0) / timedelta(milliseconds=1))


EDGE_ROWS = [("a", 0), ("a", 4999), ("a", 5000), ("b", 4999), ("a", 15000), (None, 1000)]


def _counts(spark, size_ms, advance_ms=None):
    df = spark.createDataFrame([(k, at(ms)) for k, ms in EDGE_ROWS], "key STRING, ts TIMESTAMP")
    rows = count_key_windows(df, "ts", size_ms, advance_ms).collect()
    return sorted((r.key, _ms(r.window_start), r.cnt) for r in rows)


def test_tumbling_window_edges(spark):
    assert _counts(spark, 5000) == [("a", 0, 2), ("a", 5000, 1), ("a", 15000, 1), ("b", 0, 1)]


def test_hopping_window_edges(spark):
    assert _counts(spark, 10000, 5000) == [("a", -5000, 2), ("a", 0, 3), ("a", 5000, 1), ("a", 10000, 1),
                                           ("a", 15000, 1), ("b", -5000, 1), ("b", 0, 1)]


def test_repair_uses_maximum_and_partitions_are_independent(spark):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    invalid = epoch - timedelta(milliseconds=1)
    rows = [("t", 0, 0, epoch + timedelta(milliseconds=1000)), ("t", 0, 1, epoch + timedelta(milliseconds=9000)),
            ("t", 0, 2, epoch + timedelta(milliseconds=4000)), ("t", 0, 3, invalid), ("t", 0, 4, epoch),
            ("t", 1, 0, invalid), ("t", 1, 1, epoch + timedelta(milliseconds=2000)), ("t", 1, 2, invalid)]
    df = spark.createDataFrame(rows, "topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP")
    got = {(r.partition, r.offset): r.event_time for r in repair_times(cluster_positions(df, bucket=2)).collect()}
    ms = {k: (None if v is None else int((v.replace(tzinfo=timezone.utc) - epoch) / timedelta(milliseconds=1)))
          for k, v in got.items()}
    assert [ms[(0, i)] for i in range(5)] == [1000, 9000, 4000, 9000, 0]
    assert [ms[(1, i)] for i in range(3)] == [None, 2000, 2000]


def test_grace_boundary(spark):
    day = 86_400_000
    df = spark.createDataFrame([(at(3000), at(day - 1)), (at(3000), at(day + 1)), (at(3000), at(day))],
                               "event_time TIMESTAMP, stream_time TIMESTAMP")
    got = [r.k for r in df.select(within_grace(F.col("event_time"), F.col("stream_time")).alias("k")).collect()]
    # window [0, 5000) closes once stream time reaches 5000 + 86395000 = one day
    assert got == [True, False, False]


def _random_positions(n, parts=3, seed=7):
    rnd = random.Random(seed)
    rows = []
    for p in range(parts):
        offsets = sorted(rnd.sample(range(0, 60), n))
        for o in offsets:
            value = None if rnd.random() < 0.2 else rnd.randint(0, 50)
            rows.append(("t", p, o, value))
            if rnd.random() < 0.1:
                rows.append(("t", p, o, value))  # a repeated copy of the same position
    return rows


def test_running_max_matches_brute_force(spark):
    rows = _random_positions(25)
    df = spark.createDataFrame(rows, "topic STRING, `partition` INT, `offset` BIGINT, v INT")
    for inclusive in (False, True):
        got = running_max(cluster_positions(df, bucket=4), F.col("v"), "m", inclusive=inclusive, bucket=4,
                          summary_from=df)
        result = {(r.partition, r.offset): r.m for r in got.collect()}
        pdf = pd.DataFrame(rows, columns=["topic", "partition", "offset", "v"]).drop_duplicates(
            ["partition", "offset"])
        for (p, o), m in result.items():
            earlier = pdf[(pdf.partition == p) & ((pdf.offset <= o) if inclusive else (pdf.offset < o))].v.dropna()
            assert m == (None if earlier.empty else int(earlier.max())), (p, o, inclusive)


def test_previous_row_matches_brute_force(spark):
    rows = _random_positions(30)
    df = spark.createDataFrame(rows, "topic STRING, `partition` INT, `offset` BIGINT, v INT").dropDuplicates(
        ["topic", "partition", "offset"])
    got = with_previous(df, ["offset"], partition_cols=["topic", "partition"], order_cols=["offset"],
                        bucket_col=F.floor(F.col("offset") / 7))
    result = {(r.partition, r.offset): r.previous_offset for r in got.collect()}
    by_part = {}
    for (p, o) in sorted(result):
        by_part.setdefault(p, []).append(o)
    for p, offs in by_part.items():
        assert [result[(p, o)] for o in offs] == [None] + offs[:-1]


def test_running_count_matches_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), rnd.randint(0, 40), i) for i in range(120)]
    df = spark.createDataFrame(rows, "k STRING, t INT, id INT")
    got = running_count(df, "n", group_cols=["k"], order_cols=["t", "id"],
                        sub_bucket=F.floor(F.col("t") / 6)).collect()
    result = {r.id: r.n for r in got}
    pdf = pd.DataFrame(rows, columns=["k", "t", "id"]).sort_values(["k", "t", "id"])
    pdf["n"] = pdf.groupby("k").cumcount() + 1
    assert all(result[i] == n for i, n in zip(pdf.id, pdf.n))


def test_bursts_exceed_a_multiple_of_the_median(spark):
    counts = {"odd": [1, 2, 7], "even": [1, 2, 4, 8], "equal": [1, 1, 3], "": [5], " busy": [2, 2, 2, 2, 7]}
    rows = [(key, i, i + 1, cnt) for key, found in counts.items() for i, cnt in enumerate(found)]
    df = spark.createDataFrame(rows, "key string, window_start long, window_end long, cnt long")
    found = {tuple(r) for r in alert_counts.burst_windows(df).collect()}
    assert found == {("odd", 2, 3, 7, 2.0), (" busy", 4, 5, 7, 2.0)}
    found = {tuple(r) for r in alert_counts.burst_windows(df, 2).collect()}
    assert found == {("odd", 2, 3, 7, 2.0), ("even", 3, 4, 8, 3.0), ("equal", 2, 3, 3, 1.0), (" busy", 4, 5, 7, 2.0)}
