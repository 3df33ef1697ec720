"""Names of the queries, for the command-line runner."""

from __future__ import annotations

from sluice.plans import alert_counts, delivery, jobs, live, operations, readings, stations

QUERIES = {
    # readings topic
    "reading_topic_read": readings.reading_topic_read,
    "reading_decode": readings.reading_decode,
    "reading_validation": jobs.quarantine_failing_readings,
    "validation_summary": readings.validation_summary,
    "quarantine_reason_trend": readings.quarantine_reason_trend,
    "threshold_classify": readings.threshold_classify,
    "assessment_enrich": readings.assessment_enrich,
    "alert_filter": readings.alert_filter,
    "status_route": readings.status_route,
    "device_rekey": readings.device_rekey,
    "assessment_encode": readings.assessment_encode,
    "readings_republish": jobs.publish_valid_readings,
    "threshold_sweep": readings.threshold_sweep,
    "daily_alert_share": readings.daily_alert_share,
    "station_device_map": readings.station_device_map,
    "timestamp_repair": readings.timestamp_repair,
    "partition_stream_time": readings.partition_stream_time,
    "alert_counts_per_key": alert_counts.alert_counts_per_key,
    "tumbling_alert_counts": alert_counts.tumbling_alert_counts,
    "alert_burst_windows": alert_counts.alert_burst_windows,
    "hopping_alert_counts": alert_counts.daily_hopping_alert_counts,
    "window_key_text": alert_counts.window_key_texts,
    "device_window_counts": alert_counts.device_window_counts,
    "late_record_drop": alert_counts.late_record_drop,
    "late_record_report": alert_counts.late_record_report,
    "per_record_running_counts": alert_counts.per_record_running_counts,
    "legacy_route_job": jobs.route_legacy,
    "alert_counts_by_poll_time": live.alert_counts_by_poll_time,
    "payload_counts_by_poll_time": live.payload_counts_by_poll_time,
    "count_change_log": live.count_change_log,
    "assessment_topics_migration": jobs.assessment_topics_migration,
    # stations and delivery
    "alert_incidents": stations.alert_incidents,
    "station_silences": stations.station_silences,
    "stations_in_alert": stations.stations_in_alert,
    "classifier_lag_by_poll_time": delivery.classifier_lag_by_poll_time,
    "lost_or_repeated_alerts": delivery.lost_or_repeated_alerts,
    "counting_stalls": delivery.counting_stalls,
    # operations
    "topic_partition_summary": operations.topic_partition_summary,
    "offset_gaps": operations.offset_gaps,
    "duplicate_delivery_report": operations.duplicate_delivery_report,
    "stuck_sensor_report": operations.stuck_sensor_report,
    "committed_positions": jobs.record_committed_positions,
    "consumer_lag": operations.consumer_lag,
    "restart_resume_backlog": jobs.resume_backlog,
    "reprocessed_records": operations.reprocessed_records,
    "offset_reset_events": operations.offset_reset_events,
    "latest_start_read": jobs.read_alert_topic_from_latest,
    # streaming jobs
    "station_current_status": live.station_current_status,
    "alert_notifications": live.alert_notifications,
    "station_level_history": live.station_level_history,
    "corrected_alert_counts": live.corrected_alert_counts,
    "readings_to_alert_topic": live.readings_to_alert_topic,
    "safe_route_job": live.safe_route_job,
    "routed_assessment_topics": live.routed_assessment_topics,
    "fused_readings_alert_counts": live.fused_readings_alert_counts,
    "alert_counts_event_time": live.alert_counts_event_time,
    "count_store_upsert": live.count_store_upsert,
    "count_store_scan": live.count_store_scan,
    "window_expiry": live.window_expiry,
    "running_store_scan": live.running_store_scan,
    "wall_clock_alert_counts": live.wall_clock_alert_counts,
    "watermark_window_counts": live.watermark_window_counts,
    "streaming_timestamp_repair": live.streaming_timestamp_repair,
    "readings_table_upsert": live.readings_table_upsert,
}
