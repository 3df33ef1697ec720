"""Jobs with lasting tables: runs under one name carry on, and the cut into batches doesn't matter.

Station keys, depths and times are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from sluice.plans import jobs, live, stations
from sluice.sources.topics import ENVELOPE_SCHEMA
from sluice.streaming.ordered import OrderedBatches
from tests.test_streaming import envelope_rows

T0 = datetime(2024, 6, 1, tzinfo=timezone.utc)
COUNTS = "key STRING, window_start TIMESTAMP, window_end TIMESTAMP, cnt BIGINT"


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def write_readings(spark, base: str, cuts: list[int]) -> None:
    """The readings topic as a folder that gets one more file for each range of offsets."""
    rows = spark.createDataFrame(envelope_rows(), ENVELOPE_SCHEMA)
    for low, high in zip(cuts, cuts[1:]):
        rows.where(F.col("offset").between(low, high - 1)).coalesce(1).write.mode("append").parquet(f"{base}/facility_messages.parquet")


def contents(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [live.station_current_status, live.station_level_history, live.fused_readings_alert_counts,
                                 live.readings_table_upsert, live.streaming_timestamp_repair, live.routed_assessment_topics])
def test_runs_under_one_name_carry_on(spark, scratch, job):
    write_readings(spark, f"{scratch}/whole", [0, 40])
    expected = contents(job(spark, f"{scratch}/whole"))
    assert expected
    for low, high in ((0, 9), (9, 10), (10, 33), (33, 40)):
        write_readings(spark, f"{scratch}/cut", [low, high])
        job(spark, f"{scratch}/cut", f"{scratch}/job")
    assert contents(job(spark, f"{scratch}/cut", f"{scratch}/job")) == expected


def test_corrected_counts_dont_depend_on_the_order_of_files(spark, scratch, monkeypatch):
    from sluice.streaming import corrections
    monkeypatch.setattr(corrections, "RANGE", 7)
    write_readings(spark, f"{scratch}/whole", [0, 40])
    expected = contents(live.corrected_alert_counts(spark, f"{scratch}/whole"))
    assert live.corrected_alert_counts(spark, f"{scratch}/whole").agg(F.sum("late_cnt")).first()[0] > 0
    for low, high in ((20, 30), (0, 9), (30, 40), (5, 20)):
        write_readings(spark, f"{scratch}/cut", [low, high])
        found = contents(live.corrected_alert_counts(spark, f"{scratch}/cut", f"{scratch}/job"))
    assert found == expected
    assert contents(live.corrected_alert_counts(spark, f"{scratch}/cut", f"{scratch}/job")) == expected


@pytest.mark.parametrize("job", [live.alert_counts_by_poll_time, live.payload_counts_by_poll_time, live.count_change_log,
                                 live.alert_notifications])
def test_a_second_run_counts_nothing_twice(spark, data_dir, scratch, job):
    first = contents(job(spark, f"{data_dir}/sf0.001", scratch))
    assert first and contents(job(spark, f"{data_dir}/sf0.001", scratch)) == first


def test_plans_of_streams_have_no_python_and_set_aside_what_comes_late(spark, scratch):
    rows = spark.createDataFrame(envelope_rows(), ENVELOPE_SCHEMA)
    batches = OrderedBatches(scratch, F.col("key").isNotNull())
    timed = batches.timed(rows.where("offset >= 10"), 0)
    plan = timed._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
    batches.save(timed, 0)
    assert batches.timed(rows.where("offset < 10"), 1).count() == 0
    assert spark.read.parquet(f"{scratch}/aside/batch_id=1").select("partition", "offset").distinct().count() == 20


def test_incidents_go_on_over_hours_and_partitions(spark):
    schema = "key STRING, deep_num DECIMAL(38,18), event_time TIMESTAMP, `partition` INT, `offset` BIGINT"
    from decimal import Decimal
    levels = [("a", "600", 0), ("a", "500", 10), ("a", "400", 4000), ("a", "450", 9000), ("a", "520.123", 9001), ("a", "1", 9001), ("b", "2", 5)]
    rows = [(k, Decimal(d), at(s), i % 2, i) for i, (k, d, s) in enumerate(levels)]
    found = {(r.key, r.first_offset): (r.started_at, r.last_alert_at, r.recovered_at, r.alerts, float(r.lowest_level))
             for r in stations.incidents(spark.createDataFrame(rows, schema)).collect()}
    local = lambda s: at(s).replace(tzinfo=None)
    # At 9001 s the safe reading lies in partition 0 and the alert in partition 1, so the alert comes after it.
    assert found == {("a", 1): (local(10), local(9000), local(9001), 3, 400.0), ("a", 5): (local(9001), local(9001), None, 1, 1.0),
                     ("b", 6): (local(5), local(5), None, 1, 2.0)}


def test_migrating_again_changes_nothing(spark, data_dir, scratch):
    from sluice.plans.common import assessments as topics
    once = jobs.migrate_assessments(spark, topics(spark, f"{data_dir}/odd"), f"{scratch}/once")
    again = jobs.migrate_assessments(spark, once, f"{scratch}/again")
    columns = ["topic", "partition", "offset", "key", "value", "timestamp"]
    assert once.count() > 0 and once.select(columns).exceptAll(again.select(columns)).isEmpty() and again.count() == once.count()
    ends = once.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.count_distinct("offset").alias("n"))
    assert ends.where("low <> 0 or high <> n - 1").isEmpty()


def test_notices_carry_on_between_batches_and_reruns(spark, scratch):
    from sluice.streaming.notices import Notices
    hours = [0, 5, 5.9, 6, 11, 12.5, 13, 30, 30, 31]
    rows = [(i % 2, i, "a", '{"isWarn":true,"warnMessage":"low"}', "level-standard", at(0), at(3600 * h)) for i, h in enumerate(hours)]
    rows += [(0, 90, "b", '{"isWarn":true}', "level-standard", at(0), at(7)), (0, 91, "b", '{"isWarn":false}', "level-standard", at(0), at(9 * 3600))]
    schema = "`partition` INT, `offset` BIGINT, key STRING, value STRING, topic STRING, `timestamp` TIMESTAMP, polled_at TIMESTAMP"
    alerts = spark.createDataFrame(rows, schema).where("value like '%true%'")
    # At hour 30 the alert of partition 0 comes first.
    expected = {("a", 0): 2, ("a", 3): 1, ("a", 5): 1, ("a", 8): 2, ("b", 90): 0}
    for name, cuts in (("whole", [0, 99]), ("cut", [0, 2, 3, 6, 9, 99])):
        notices = Notices(spark, f"{scratch}/{name}")
        for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(2):  # the second time as after a crash before the commit
                notices._add(alerts.where(F.col("offset").between(low, high - 1)), number)
        found = {(r.key, r.offset): r.held_back for r in notices.read().collect()}
        assert found == expected and sum(found.values()) + len(found) == alerts.count()


def test_stations_in_alert_count_the_moments_between_changes(spark):
    from decimal import Decimal
    schema = "key STRING, deep_num DECIMAL(38,18), event_time TIMESTAMP, `partition` INT, `offset` BIGINT"
    # b recovers at the very start of the second hour; the third has no reading; of two at one time the last counts.
    levels = [("a", 1, 10), ("b", 1, 20), ("b", 600, 3600), ("c", 1, 3700), ("c", 600, 3700), ("a", 600, 3 * 3600 + 5)]
    rows = [(k, Decimal(d), at(s), 0, i) for i, (k, d, s) in enumerate(levels)]
    found = stations.in_alert_per_hour(spark.createDataFrame(rows, schema)).orderBy("hour").collect()
    assert [(r.stations, r.peak, r.at_end) for r in found] == [(2, 2, 2), (3, 1, 1), (3, 1, 1), (3, 1, 0)]
    assert stations.in_alert_per_hour(spark.createDataFrame([], schema)).count() == 0
