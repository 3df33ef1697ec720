"""Plan shape: built-in expressions only, filters at the scan, one shuffle of the records."""

from __future__ import annotations

import re

import pytest

from sluice.plans import alert_counts, operations, readings, routing
from sluice.plans import sql_reference as ref
from tests.compare import assert_same

BATCH_QUERIES = [readings.reading_decode, readings.reading_validation, readings.threshold_sweep,
                 readings.daily_alert_share, alert_counts.tumbling_alert_counts,
                 alert_counts.per_record_running_counts, alert_counts.alert_counts_with_grace,
                 
                 operations.offset_gaps, operations.consumer_lag, routing.alert_topic_rows]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_batch_queries_stay_in_the_jvm(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.01"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_decode_happens_once_before_the_record_shuffle(spark, data_dir):
    df = alert_counts.tumbling_alert_counts(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The reading schema is parsed in exactly one generator; the value column never reaches a shuffle.
    assert plan.count("DecimalType(38,18),true), StructField(macId") == 1
    lines = _plan(df).splitlines()
    children = [lines[i + 1] for i, line in enumerate(lines)
                if "Exchange hashpartitioning(topic" in line and "_bkt" in line]
    assert children and all("value#" not in child for child in children)


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(readings.timestamp_repair(spark, base), base, ref.TIMESTAMP_REPAIR_SQL)
        assert_same(readings.daily_alert_share(spark, base), base, ref.DAILY_ALERT_SHARE_SQL)
        assert_same(alert_counts.daily_hopping_alert_counts(spark, base), base, ref.HOPPING_ALERT_COUNTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("query", [operations.consumer_lag, operations.restart_resume_backlog,
                                   operations.latest_start_read], ids=lambda q: q.__name__)
def test_joins_with_positions_split_a_busy_partition(spark, data_dir, query):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    try:
        joins = re.findall(r"SortMergeJoin \[([^\]]*)\]", _plan(query(spark, f"{data_dir}/sf0.01")))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert joins and all("_part#" in keys for keys in joins)
