"""Every query with a fixed result equals its reference SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from sluice.plans import  jobs, live, stations
from sluice.plans import sql_reference as ref
from tests.compare import assert_same

STREAMING_CASES = {
    "live_alert_counts_by_poll_time": (live.alert_counts_by_poll_time, ref.ALERT_COUNTS_BY_POLL_TIME_SQL),
    "live_payload_counts_by_poll_time": (live.payload_counts_by_poll_time, ref.PAYLOAD_COUNTS_BY_POLL_TIME_SQL),
    "live_count_change_log": (live.count_change_log, ref.COUNT_CHANGE_LOG_SQL),
    "quarantine_failing_readings": (jobs.quarantine_failing_readings, ref.READING_VALIDATION_SQL),
    "publish_valid_readings": (jobs.publish_valid_readings, ref.READINGS_REPUBLISH_SQL),
    "record_committed_positions": (jobs.record_committed_positions, ref.COMMITTED_POSITIONS_SQL),
    "read_alert_topic_from_latest": (jobs.read_alert_topic_from_latest, ref.LATEST_START_READ_SQL),
    "readings_to_alert_topic": (live.readings_to_alert_topic, ref.READINGS_TO_ALERT_TOPIC_SQL),
    "safe_route_job": (live.safe_route_job, ref.SAFE_ROUTE_JOB_SQL),
    "routed_assessment_topics": (live.routed_assessment_topics, ref.ROUTED_ASSESSMENT_TOPICS_SQL),
    "fused_readings_alert_counts": (live.fused_readings_alert_counts, ref.FUSED_READINGS_ALERT_COUNTS_SQL),
    "alert_counts_event_time": (live.alert_counts_event_time, ref.ALERT_COUNTS_EVENT_TIME_SQL),
    "readings_table_upsert": (live.readings_table_upsert, ref.READINGS_TABLE_UPSERT_SQL),
    "count_store_upsert": (live.count_store_upsert, ref.COUNT_STORE_UPSERT_SQL),
    "count_store_scan": (live.count_store_scan, ref.COUNT_STORE_SCAN_SQL),
    "window_expiry": (live.window_expiry, ref.WINDOW_EXPIRY_SQL),
    "streaming_timestamp_repair": (live.streaming_timestamp_repair, ref.STREAMING_TIMESTAMP_REPAIR_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAMING_CASES))
def test_streaming_query_matches_reference_sql(spark, data_dir, name):
    query, sql = STREAMING_CASES[name]
    base = f"{data_dir}/sf0.01"
    assert_same(query(spark, base), base, sql)
