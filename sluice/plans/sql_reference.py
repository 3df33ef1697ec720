"""Reference SQL (DuckDB dialect) stating what the readings queries return.

Tables are registered as views under their names (``facility_messages`` ...).
The tests run each statement and compare it with the Spark query.  Depth
numbers are read from the JSON text itself so that they stay exact decimals.
"""

# Distinct readings records with decoded fields, validity reason and repaired event time.
READINGS_CTE = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM facility_messages
), parsed AS (
  SELECT *,
    CASE WHEN value IS NULL THEN false
         WHEN NOT json_valid(value) THEN false
         ELSE json_type(value) = 'OBJECT' END AS is_obj
  FROM recs
), typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(value, '$.deepNum') END AS depth_type
  FROM parsed
), decoded AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(value, '$.macId') END AS mac_id,
    CASE WHEN is_obj THEN json_extract_string(value, '$.facilityName') END AS facility_name,
    CASE WHEN depth_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
           THEN TRY_CAST(regexp_extract(value, '"deepNum"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) AS DECIMAL(38,18))
         WHEN depth_type = 'VARCHAR'
           THEN TRY_CAST(json_extract_string(value, '$.deepNum') AS DECIMAL(38,18)) END AS depth
  FROM typed
), classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT is_obj THEN 'not_object'
         WHEN depth_type IS NULL OR depth_type = 'NULL' THEN 'missing_depth'
         WHEN depth IS NULL THEN 'bad_depth' END AS decode_reason
  FROM decoded
), readings AS (
  SELECT *, decode_reason IS NULL AS is_valid,
    CASE WHEN decode_reason IS NULL THEN depth END AS deep_num,
    CASE WHEN epoch_ms("timestamp") >= 0 THEN "timestamp"
         ELSE max(CASE WHEN epoch_ms("timestamp") >= 0 THEN "timestamp" END) OVER (
              PARTITION BY topic, "partition" ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS event_time
  FROM classified
), alerts AS (
  SELECT * FROM readings WHERE is_valid AND deep_num < 520.123
), counted AS (
  SELECT * FROM alerts WHERE key IS NOT NULL AND event_time IS NOT NULL
)
"""

TUMBLING_ALERT_COUNTS_SQL = READINGS_CTE + r"""
SELECT key, (to_timestamp(0) + to_microseconds(epoch_us(event_time) // 5000000 * 5000000)) AS window_start,
       (to_timestamp(0) + to_microseconds(epoch_us(event_time) // 5000000 * 5000000 + 5000000)) AS window_end,
       count(*) AS cnt
FROM counted GROUP BY ALL
"""

# Windows with more than three times the key's median count.
ALERT_BURST_WINDOWS_SQL = f"""
WITH counts AS ({TUMBLING_ALERT_COUNTS_SQL}),
medians AS (SELECT key, CAST(median(cnt) AS DOUBLE) AS median_cnt FROM counts GROUP BY key)
SELECT key, window_start, window_end, cnt, median_cnt
FROM counts JOIN medians USING (key) WHERE cnt > 3 * median_cnt
"""

# Millisecond text of a timestamp and the epoch-aligned window helpers used below.
_MS = "epoch_ms({t})"


def _bucket_start(t: str, size_ms: int) -> str:
    return f"(to_timestamp(0) + to_microseconds(epoch_us({t}) // {size_ms * 1000} * {size_ms * 1000}))"


def _bucket_end(t: str, size_ms: int) -> str:
    return f"(to_timestamp(0) + to_microseconds(epoch_us({t}) // {size_ms * 1000} * {size_ms * 1000} + {size_ms * 1000}))"


ALERT_SUFFIX_SQL = "'号水位线已经超出预警标准!'"
SAFE_SQL = "'水位线安全!'"
# Decimal depth as JSON number text without padding zeros (100, 1.5, 0).
_DEPTH_TEXT = "rtrim(rtrim(CAST(deep_num AS VARCHAR), '0'), '.')"
_MESSAGE = (f"CASE WHEN deep_num < 520.123 THEN coalesce(key, 'null') || {ALERT_SUFFIX_SQL} "
            f"ELSE {SAFE_SQL} END")

READING_TOPIC_READ_SQL = READINGS_CTE + """
SELECT topic, "partition", "offset", key, value, "timestamp" FROM recs
"""

READING_DECODE_SQL = READINGS_CTE + """
SELECT "partition", "offset", key, mac_id, facility_name, deep_num, is_valid FROM readings
"""

_FAILURES = """, failures AS (
  SELECT *, coalesce(decode_reason, CASE WHEN event_time IS NULL THEN 'no_time' END) AS reason
  FROM readings
)"""

READING_VALIDATION_SQL = READINGS_CTE + _FAILURES + """
SELECT "partition", "offset", key, value, reason FROM failures WHERE reason IS NOT NULL
"""

VALIDATION_SUMMARY_SQL = READINGS_CTE + _FAILURES + """
SELECT topic, "partition", reason, count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM failures WHERE reason IS NOT NULL GROUP BY ALL
"""

THRESHOLD_CLASSIFY_SQL = READINGS_CTE + """
SELECT "partition", "offset", deep_num, deep_num < 520.123 AS is_warn FROM readings WHERE is_valid
"""

ASSESSMENT_ENRICH_SQL = READINGS_CTE + f"""
SELECT "partition", "offset", key, mac_id, facility_name, deep_num, deep_num < 520.123 AS is_warn,
       {_MESSAGE} AS warn_message
FROM readings WHERE is_valid
"""

ALERT_FILTER_SQL = READINGS_CTE + f"""
SELECT "partition", "offset", key, deep_num, coalesce(key, 'null') || {ALERT_SUFFIX_SQL} AS warn_message
FROM alerts
"""

STATUS_ROUTE_SQL = READINGS_CTE + """
SELECT "partition", "offset", key,
       CASE WHEN deep_num < 520.123 THEN 'level-standard' ELSE 'level-out-of-standard' END AS topic
FROM readings WHERE is_valid
"""

DEVICE_REKEY_SQL = READINGS_CTE + f"""
SELECT "partition", "offset", mac_id AS key, key AS station_key,
       coalesce(key, 'null') || {ALERT_SUFFIX_SQL} AS warn_message
FROM alerts
"""

_ASSESSMENT_JSON = ("""'{"macId":' || coalesce(to_json(mac_id), 'null') || """
                    """',"facilityName":' || coalesce(to_json(facility_name), 'null') || """
                    f"""',"deepNum":' || {_DEPTH_TEXT} || """
                    """',"isWarn":' || CASE WHEN deep_num < 520.123 THEN 'true' ELSE 'false' END || """
                    f"""',"warnMessage":' || to_json({_MESSAGE}) || '}}'""")

ASSESSMENT_ENCODE_SQL = READINGS_CTE + f"""
SELECT "partition", "offset", key, {_ASSESSMENT_JSON} AS value FROM readings WHERE is_valid
"""

READINGS_REPUBLISH_SQL = READINGS_CTE + f"""
SELECT "partition" AS source_partition, "offset" AS source_offset, key,
       '{{' || concat_ws(',', '"deepNum":' || {_DEPTH_TEXT},
                          CASE WHEN facility_name IS NOT NULL THEN '"facilityName":' || to_json(facility_name) END,
                          CASE WHEN mac_id IS NOT NULL THEN '"macId":' || to_json(mac_id) END) || '}}' AS value,
       "timestamp"
FROM readings WHERE is_valid
"""

THRESHOLD_SWEEP_SQL = READINGS_CTE + """
SELECT CAST(t AS DECIMAL(38,18)) AS threshold, count(*) AS readings,
       count(*) FILTER (WHERE deep_num < t) AS alerts
FROM readings, (VALUES (500::DECIMAL(38,18)), (520.123::DECIMAL(38,18)), (540::DECIMAL(38,18))) AS v(t)
WHERE is_valid GROUP BY t
"""

DAILY_ALERT_SHARE_SQL = READINGS_CTE + """
SELECT key, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE deep_num < 520.123) AS alerts,
       count(*) FILTER (WHERE deep_num < 520.123) / count(*) AS alert_share
FROM readings WHERE is_valid AND key IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

STATION_DEVICE_MAP_SQL = READINGS_CTE + """
SELECT key, mac_id, count(*) AS readings, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM readings WHERE is_valid AND key IS NOT NULL AND mac_id IS NOT NULL GROUP BY ALL
"""

TIMESTAMP_REPAIR_SQL = READINGS_CTE + """
SELECT "partition", "offset", "timestamp", event_time AS repaired_time FROM readings
"""

PARTITION_STREAM_TIME_SQL = READINGS_CTE + """
, prior AS (
  SELECT *, epoch_ms("timestamp") >= 0 AS valid,
         max(CASE WHEN epoch_ms("timestamp") >= 0 THEN "timestamp" END) OVER (
             PARTITION BY topic, "partition" ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM recs
)
SELECT topic, "partition", max("timestamp") FILTER (WHERE valid) AS stream_time,
       count(*) FILTER (WHERE NOT valid) AS invalid_records,
       count(*) FILTER (WHERE valid AND "timestamp" < before_max) AS out_of_order,
       coalesce(max(epoch_ms(before_max) - epoch_ms("timestamp")) FILTER (WHERE valid AND "timestamp" < before_max), 0) AS max_delay_ms
FROM prior GROUP BY ALL
"""

ALERT_COUNTS_PER_KEY_SQL = READINGS_CTE + """
SELECT key, count(*) AS cnt FROM alerts WHERE key IS NOT NULL GROUP BY key
"""

HOPPING_ALERT_COUNTS_SQL = READINGS_CTE + """
, hops AS (
  SELECT key, (epoch_us(event_time) // 21600000000 - i) * 21600000000 AS start_us
  FROM counted, range(4) r(i)
)
SELECT key, (to_timestamp(0) + to_microseconds(start_us)) AS window_start,
       (to_timestamp(0) + to_microseconds(start_us + 86400000000)) AS window_end, count(*) AS cnt
FROM hops GROUP BY ALL
"""

WINDOW_KEY_TEXT_SQL = READINGS_CTE + """
SELECT printf('[%s@%d/%d]', key, epoch_us(event_time) // 5000000 * 5000,
              epoch_us(event_time) // 5000000 * 5000 + 5000) AS window_key, count(*) AS cnt
FROM counted GROUP BY ALL
"""

DEVICE_WINDOW_COUNTS_SQL = READINGS_CTE + f"""
SELECT mac_id AS key, {_bucket_start('event_time', 3600000)} AS window_start,
       {_bucket_end('event_time', 3600000)} AS window_end, count(*) AS cnt
FROM alerts WHERE mac_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

_GRACED = """
, graced AS (
  SELECT *, max(event_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM counted
), judged AS (
  SELECT *, epoch_us(event_time) // 5000000 * 5000 + 5000 > epoch_ms(stream_time) - 86395000 AS kept
  FROM graced
)
"""

LATE_RECORD_DROP_SQL = READINGS_CTE + _GRACED + """
SELECT "partition", "offset", key, event_time FROM judged WHERE kept
"""

LATE_RECORD_REPORT_SQL = READINGS_CTE + _GRACED + f"""
SELECT "partition", "offset", key, event_time, {_bucket_start('event_time', 5000)} AS window_start,
       stream_time, epoch_ms(stream_time) - epoch_ms(event_time) AS lateness_ms
FROM judged WHERE NOT kept
"""

FUSED_READINGS_ALERT_COUNTS_SQL = READINGS_CTE + _GRACED + f"""
SELECT key, {_bucket_start('event_time', 5000)} AS window_start, {_bucket_end('event_time', 5000)} AS window_end,
       count(*) AS cnt
FROM judged WHERE kept GROUP BY ALL
"""

PER_RECORD_RUNNING_COUNTS_SQL = READINGS_CTE + f"""
SELECT "partition", "offset", key, {_bucket_start('event_time', 86400000)} AS window_start,
       row_number() OVER (PARTITION BY key, epoch_us(event_time) // 86400000000
                          ORDER BY event_time, "partition", "offset") AS cnt
FROM counted
"""

READINGS_TO_ALERT_TOPIC_SQL = READINGS_CTE + f"""
SELECT "partition" AS source_partition, "offset" AS source_offset, key, {_ASSESSMENT_JSON} AS value,
       event_time AS "timestamp", mac_id, facility_name, deep_num, true AS is_warn, {_MESSAGE} AS warn_message
FROM alerts WHERE event_time IS NOT NULL
"""

SAFE_ROUTE_JOB_SQL = READINGS_CTE + f"""
SELECT "partition" AS source_partition, "offset" AS source_offset, key,
       '{{' || concat_ws(',', CASE WHEN mac_id IS NOT NULL THEN '"macId":' || to_json(mac_id) END,
                          CASE WHEN facility_name IS NOT NULL THEN '"facilityName":' || to_json(facility_name) END,
                          '"deepNum":' || {_DEPTH_TEXT}, '"isWarn":false',
                          '"warnMessage":' || to_json({SAFE_SQL})) || '}}' AS value,
       event_time AS "timestamp", mac_id, facility_name, deep_num, false AS is_warn, {SAFE_SQL} AS warn_message
FROM readings WHERE is_valid AND NOT deep_num < 520.123 AND event_time IS NOT NULL
"""

ROUTED_ASSESSMENT_TOPICS_SQL = READINGS_CTE + f"""
SELECT "partition" AS source_partition, "offset" AS source_offset,
       CASE WHEN deep_num < 520.123 THEN 'level-standard' ELSE 'level-out-of-standard' END AS topic,
       key, deep_num < 520.123 AS is_warn, {_MESSAGE} AS warn_message, event_time AS "timestamp"
FROM readings WHERE is_valid AND event_time IS NOT NULL
"""

READINGS_TABLE_UPSERT_SQL = READINGS_CTE + """
SELECT "partition", "offset", key, mac_id, facility_name, deep_num, "timestamp", event_time
FROM readings WHERE is_valid
"""

STREAMING_TIMESTAMP_REPAIR_SQL = TIMESTAMP_REPAIR_SQL

# Distinct assessment records with decoded payload, validity and repaired event time.
ASSESSMENTS_CTE = r"""
WITH arecs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM facility_assessments
), aparsed AS (
  SELECT *,
    CASE WHEN value IS NULL THEN false WHEN NOT json_valid(value) THEN false
         ELSE json_type(value) = 'OBJECT' END AS is_obj
  FROM arecs
), atyped AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(value, '$.deepNum') END AS depth_type,
    CASE WHEN is_obj THEN json_type(value, '$.isWarn') END AS warn_type
  FROM aparsed
), adecoded AS (
  SELECT *,
    CASE WHEN depth_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
           THEN TRY_CAST(regexp_extract(value, '"deepNum"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) AS DECIMAL(38,18))
         WHEN depth_type = 'VARCHAR'
           THEN TRY_CAST(json_extract_string(value, '$.deepNum') AS DECIMAL(38,18)) END AS depth
  FROM atyped
), avalid AS (
  SELECT *,
    is_obj AND (depth_type IS NULL OR depth_type = 'NULL' OR depth IS NOT NULL)
           AND (warn_type IS NULL OR warn_type IN ('NULL', 'BOOLEAN')) AS is_valid
  FROM adecoded
), assessed AS (
  SELECT topic, "partition", "offset", key, value, "timestamp", is_valid, is_obj, depth,
    CASE WHEN is_valid THEN json_extract_string(value, '$.macId') END AS mac_id,
    CASE WHEN is_valid THEN json_extract_string(value, '$.facilityName') END AS facility_name,
    CASE WHEN is_valid THEN depth END AS deep_num,
    CASE WHEN is_valid AND warn_type = 'BOOLEAN' THEN CAST(json_extract(value, '$.isWarn') AS BOOLEAN) END AS is_warn,
    CASE WHEN is_valid THEN json_extract_string(value, '$.warnMessage') END AS warn_message,
    CASE WHEN epoch_ms("timestamp") >= 0 THEN "timestamp"
         ELSE max(CASE WHEN epoch_ms("timestamp") >= 0 THEN "timestamp" END) OVER (
              PARTITION BY topic, "partition" ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS event_time
  FROM avalid
), first_polls AS (
  SELECT group_id, topic, "partition", "offset", min(consumed_at) AS processing_time,
         count(*) AS consumed_times
  FROM consumed_records GROUP BY ALL
), counter_stamped AS (
  SELECT a.*, p.processing_time, p.consumed_times
  FROM assessed a JOIN first_polls p USING (topic, "partition", "offset")
  WHERE a.topic = 'level-standard' AND p.group_id = 'level-counter'
), poll_counted AS (
  SELECT * FROM counter_stamped WHERE is_valid AND key IS NOT NULL
)
"""

ASSESSMENT_DECODE_SQL = ASSESSMENTS_CTE + """
SELECT topic, "partition", "offset", key, mac_id, facility_name, deep_num, is_warn, warn_message, is_valid
FROM assessed
"""

ASSESSMENT_RULE_AUDIT_SQL = ASSESSMENTS_CTE + f"""
, audited AS (
  SELECT topic, "partition", "offset", key, depth AS deep_num,
         CASE WHEN warn_type = 'BOOLEAN' THEN CAST(json_extract(value, '$.isWarn') AS BOOLEAN) END AS is_warn,
         CASE WHEN json_type(value, '$.warnMessage') = 'VARCHAR' THEN json_extract_string(value, '$.warnMessage')
              WHEN json_type(value, '$.warnMessage') IN ('NULL') THEN NULL
              ELSE json_extract_string(value, '$.warnMessage') END AS warn_message,
         depth < 520.123 AS expected_warn,
         CASE WHEN depth < 520.123 THEN coalesce(key, 'null') || {ALERT_SUFFIX_SQL} ELSE {SAFE_SQL} END AS expected_message
  FROM avalid WHERE is_obj AND depth IS NOT NULL
)
SELECT * FROM audited
WHERE is_warn IS NULL OR is_warn <> expected_warn OR warn_message IS NULL OR warn_message <> expected_message
"""

PAYLOAD_VALUE_COUNTS_SQL = ASSESSMENTS_CTE + f"""
SELECT mac_id, facility_name, deep_num, is_warn, warn_message,
       {_bucket_start('event_time', 86400000)} AS window_start, {_bucket_end('event_time', 86400000)} AS window_end,
       count(*) AS cnt
FROM assessed WHERE topic = 'level-out-of-standard' AND is_valid AND event_time IS NOT NULL GROUP BY ALL
"""

ALERT_COUNTS_EVENT_TIME_SQL = ASSESSMENTS_CTE + f"""
, acounted AS (
  SELECT * FROM assessed
  WHERE topic = 'level-standard' AND is_valid AND key IS NOT NULL AND event_time IS NOT NULL
), agraced AS (
  SELECT *, max(event_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
  FROM acounted
)
SELECT key, {_bucket_start('event_time', 5000)} AS window_start, {_bucket_end('event_time', 5000)} AS window_end,
       count(*) AS cnt
FROM agraced WHERE epoch_us(event_time) // 5000000 * 5000 + 5000 > epoch_ms(stream_time) - 86395000
GROUP BY ALL
"""

POLL_TIME_STAMP_SQL = ASSESSMENTS_CTE + """
SELECT "partition", "offset", key, "timestamp", processing_time, consumed_times FROM counter_stamped
"""

ALERT_COUNTS_BY_POLL_TIME_SQL = ASSESSMENTS_CTE + f"""
SELECT key, {_bucket_start('processing_time', 5000)} AS window_start,
       {_bucket_end('processing_time', 5000)} AS window_end, count(*) AS cnt
FROM poll_counted GROUP BY ALL
"""

AT_LEAST_ONCE_WINDOW_COUNTS_SQL = ASSESSMENTS_CTE + f"""
SELECT a.key, {_bucket_start('c.consumed_at', 5000)} AS window_start,
       {_bucket_end('c.consumed_at', 5000)} AS window_end, count(*) AS cnt
FROM assessed a JOIN consumed_records c USING (topic, "partition", "offset")
WHERE a.topic = 'level-standard' AND c.group_id = 'level-counter' AND a.is_valid AND a.key IS NOT NULL
GROUP BY ALL
"""

UNCOUNTED_ALERT_RECORDS_SQL = ASSESSMENTS_CTE + """
, judged AS (
  SELECT a."partition", a."offset", a.key,
         CASE WHEN a.value IS NULL THEN 'null_value' WHEN NOT a.is_valid THEN 'undecodable'
              WHEN a.key IS NULL THEN 'null_key' WHEN p."offset" IS NULL THEN 'never_consumed' END AS reason
  FROM assessed a
  LEFT JOIN (SELECT * FROM first_polls WHERE group_id = 'level-counter') p USING (topic, "partition", "offset")
  WHERE a.topic = 'level-standard'
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

PAYLOAD_COUNTS_BY_POLL_TIME_SQL = ASSESSMENTS_CTE + f"""
SELECT a.mac_id, a.facility_name, a.deep_num, a.is_warn, a.warn_message,
       {_bucket_start('p.processing_time', 5000)} AS window_start,
       {_bucket_end('p.processing_time', 5000)} AS window_end, count(*) AS cnt
FROM assessed a JOIN first_polls p USING (topic, "partition", "offset")
WHERE a.topic = 'level-out-of-standard' AND p.group_id = 'level-value-counter' AND a.is_valid
GROUP BY ALL
"""

COUNT_CHANGE_LOG_SQL = ASSESSMENTS_CTE + """
SELECT printf('[Customer Transactions Counts]: [%s@%d/%d], %d', key,
              epoch_us(processing_time) // 5000000 * 5000, epoch_us(processing_time) // 5000000 * 5000 + 5000,
              count(*)) AS line
FROM poll_counted GROUP BY key, epoch_us(processing_time) // 5000000
"""

COUNT_STORE_UPSERT_SQL = ALERT_COUNTS_BY_POLL_TIME_SQL

COUNT_STORE_SCAN_SQL = ASSESSMENTS_CTE + f"""
, counts AS (
  SELECT key, {_bucket_start('processing_time', 5000)} AS window_start,
         {_bucket_end('processing_time', 5000)} AS window_end, count(*) AS cnt
  FROM poll_counted GROUP BY ALL
)
SELECT *, 'Count for' || key || ':' || CAST(cnt AS VARCHAR) AS line FROM counts
"""

WINDOW_EXPIRY_SQL = ASSESSMENTS_CTE + f"""
, counts AS (
  SELECT key, {_bucket_start('processing_time', 5000)} AS window_start,
         {_bucket_end('processing_time', 5000)} AS window_end, count(*) AS cnt
  FROM poll_counted GROUP BY ALL
)
SELECT * FROM counts
WHERE epoch_ms(window_start) > (SELECT epoch_ms(max(processing_time)) FROM poll_counted) - 86400000
"""

# Distinct records of both topics.
TOPICS_CTE = """
WITH rows_all AS (
  SELECT * FROM facility_messages UNION ALL SELECT * FROM facility_assessments
), recs_all AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM rows_all
), latest AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
         max(commit_time) AS commit_time
  FROM (SELECT DISTINCT * FROM offset_commits) GROUP BY ALL
), group_topics AS (
  SELECT * FROM (VALUES ('level-classifier', 'level-readings'), ('level-counter', 'level-standard'),
                        ('level-value-counter', 'level-out-of-standard')) AS g(group_id, topic)
)
"""

TOPIC_PARTITION_SUMMARY_SQL = TOPICS_CTE + """
, copies AS (
  SELECT topic, "partition", "offset", count(*) AS n, any_value("timestamp") AS ts FROM rows_all GROUP BY ALL
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS end_offset, count(*) AS records, sum(n - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE epoch_ms(ts) < 0) AS invalid_times,
       min(ts) FILTER (WHERE epoch_ms(ts) >= 0) AS min_time, max(ts) FILTER (WHERE epoch_ms(ts) >= 0) AS max_time
FROM copies GROUP BY ALL
"""

OFFSET_GAPS_SQL = TOPICS_CTE + """
, nexts AS (
  SELECT topic, "partition", "offset" AS after_offset,
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before_offset
  FROM recs_all
)
SELECT topic, "partition", after_offset, before_offset, before_offset - after_offset - 1 AS missing
FROM nexts WHERE before_offset - after_offset > 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = TOPICS_CTE + """
SELECT topic, "partition", min("offset") AS first_offset, key, count(*) AS copies
FROM recs_all GROUP BY topic, "partition", key, value, "timestamp" HAVING count(*) >= 2
"""

COMMITTED_POSITIONS_SQL = """
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
       max(commit_time) AS commit_time, count(*) AS commits
FROM (SELECT DISTINCT * FROM offset_commits) GROUP BY ALL
"""

CONSUMER_LAG_SQL = TOPICS_CTE + """
SELECT l.group_id, l.topic, l."partition", l.committed_offset,
       max(r."offset") + 1 AS end_offset,
       count(*) FILTER (WHERE r."offset" >= l.committed_offset) AS lag_records
FROM latest l JOIN group_topics g USING (group_id, topic)
JOIN recs_all r ON r.topic = l.topic AND r."partition" = l."partition"
GROUP BY ALL
"""

RESTART_RESUME_BACKLOG_SQL = TOPICS_CTE + """
SELECT g.group_id, r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM recs_all r JOIN group_topics g USING (topic)
LEFT JOIN latest l ON l.group_id = g.group_id AND l.topic = r.topic AND l."partition" = r."partition"
WHERE (l.committed_offset IS NULL AND g.group_id = 'level-classifier') OR r."offset" >= l.committed_offset
"""

REPROCESSED_RECORDS_SQL = """
SELECT group_id, topic, "partition", "offset", count(*) AS times_consumed,
       min(consumed_at) AS first_consumed_at, max(consumed_at) AS last_consumed_at
FROM consumed_records GROUP BY ALL HAVING count(*) >= 2
"""

OFFSET_RESET_EVENTS_SQL = """
WITH ordered AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY commit_time, committed_offset) AS previous_offset
  FROM (SELECT DISTINCT * FROM offset_commits)
)
SELECT group_id, topic, "partition", commit_time, previous_offset, committed_offset
FROM ordered WHERE committed_offset < previous_offset
"""

LATEST_START_READ_SQL = TOPICS_CTE + """
, starts AS (
  SELECT topic, "partition", arg_min(committed_offset, (commit_time, committed_offset)) AS start_offset
  FROM offset_commits WHERE group_id = 'level-counter' GROUP BY ALL
)
SELECT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
FROM recs_all r JOIN starts s USING (topic, "partition")
WHERE r.topic = 'level-standard' AND r."offset" >= s.start_offset
"""

STUCK_SENSOR_REPORT_SQL = """
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM facility_assessments
), marked AS (
  SELECT *, value IS NULL OR value IS DISTINCT FROM lag(value) OVER w AS starts
  FROM recs WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
), runs AS (
  SELECT *, max(CASE WHEN starts THEN "offset" END) OVER (
              PARTITION BY topic, "partition" ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM marked
)
SELECT topic, "partition", run_start AS first_offset, max("offset") AS last_offset, arg_min(key, "offset") AS key,
       count(*) AS records, min("timestamp") FILTER (epoch_us("timestamp") >= 0) AS first_time,
       max("timestamp") FILTER (epoch_us("timestamp") >= 0) AS last_time
FROM runs WHERE value IS NOT NULL GROUP BY topic, "partition", run_start HAVING count(*) >= 2
"""

QUARANTINE_REASON_TREND_SQL = READINGS_CTE + _FAILURES + """
SELECT (to_timestamp(0) + to_microseconds(epoch_us(event_time) // 3600000000 * 3600000000)) AS hour, reason,
       count(*) AS records
FROM failures WHERE reason IS NOT NULL GROUP BY ALL
"""

# Valid readings with a station key and an event time.
_KEYED = """, keyed AS (
  SELECT *, deep_num < 520.123 AS is_alert FROM readings
  WHERE is_valid AND key IS NOT NULL AND event_time IS NOT NULL
)"""

STATION_CURRENT_STATUS_SQL = READINGS_CTE + _KEYED + """
SELECT DISTINCT ON (key) key, "partition", "offset", event_time, mac_id, facility_name, deep_num, is_alert AS is_warn
FROM keyed ORDER BY key, event_time DESC, "partition" DESC, "offset" DESC
"""

STATION_LEVEL_HISTORY_SQL = READINGS_CTE + _KEYED + f"""
SELECT key, {_bucket_start('event_time', 3600000)} AS "hour", count(*) AS readings, min(deep_num) AS min_level,
       max(deep_num) AS max_level, sum(CAST(deep_num AS DOUBLE)) / count(*) AS mean_level,
       last(deep_num ORDER BY event_time, "partition", "offset") AS last_level
FROM keyed GROUP BY ALL
"""

# An alert opens an incident unless the station's reading before it was one, too.
ALERT_INCIDENTS_SQL = READINGS_CTE + _KEYED + """
, marked AS (
  SELECT *, is_alert AND NOT coalesce(lag(is_alert) OVER w, false) AS opens,
         lead(CASE WHEN NOT is_alert THEN event_time END) OVER w AS recovery
  FROM keyed WINDOW w AS (PARTITION BY key ORDER BY event_time, "partition", "offset")
), numbered AS (
  SELECT *, count_if(opens) OVER (PARTITION BY key ORDER BY event_time, "partition", "offset") AS incident FROM marked
)
SELECT key, first("partition" ORDER BY event_time, "partition", "offset") AS first_partition,
       first("offset" ORDER BY event_time, "partition", "offset") AS first_offset,
       min(event_time) AS started_at, max(event_time) AS last_alert_at, max(recovery) AS recovered_at,
       count(*) AS alerts, min(deep_num) AS lowest_level
FROM numbered WHERE is_alert GROUP BY key, incident
"""

STATION_SILENCES_SQL = READINGS_CTE + _KEYED + """
, followed AS (
  SELECT *, lead(event_time) OVER (PARTITION BY key ORDER BY event_time, "partition", "offset") AS silent_to,
         max(event_time) OVER () AS data_end
  FROM keyed
)
SELECT key, event_time AS silent_from, silent_to, epoch_ms(coalesce(silent_to, data_end)) - epoch_ms(event_time) AS silent_ms,
       deep_num AS last_level, is_alert AS in_alert
FROM followed WHERE epoch_ms(coalesce(silent_to, data_end)) - epoch_ms(event_time) > 86400000
"""

ASSESSMENT_TOPICS_MIGRATION_SQL = READINGS_CTE.replace("facility_messages", "facility_assessments") + f"""
SELECT topic AS source_topic, "partition" AS source_partition, "offset" AS source_offset,
       CASE WHEN deep_num < 520.123 THEN 'level-standard' ELSE 'level-out-of-standard' END AS topic,
       key, "timestamp", mac_id, facility_name, deep_num, deep_num < 520.123 AS is_warn, {_MESSAGE} AS warn_message
FROM readings WHERE is_valid
"""

LOST_OR_REPEATED_ALERTS_SQL = READINGS_CTE + """
, polled AS (
  SELECT topic, "partition", "offset", count(*) AS polls, count(flushed_at) AS confirmed
  FROM (SELECT DISTINCT * FROM classifier_polls WHERE group_id = 'level-classifier') GROUP BY ALL
)
SELECT a."partition", a."offset", key, coalesce(polls, 0) AS polls, coalesce(confirmed, 0) AS confirmed,
       CASE WHEN polls IS NULL THEN 'never_polled' WHEN confirmed = 0 THEN 'unconfirmed' ELSE 'repeated' END AS outcome
FROM alerts a LEFT JOIN polled p ON p.topic = a.topic AND p."partition" = a."partition" AND p."offset" = a."offset"
WHERE coalesce(confirmed, 0) <> 1
"""

# A wait opens a stall when every wait that began before it, or with it, has ended.
COUNTING_STALLS_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS began FROM facility_assessments WHERE epoch_ms("timestamp") >= 0
), polled AS (
  SELECT group_id, topic, "partition", "offset", min(consumed_at) AS ended FROM consumed_records GROUP BY ALL
), waits AS (
  SELECT group_id, topic, "partition", "offset", began, ended FROM recs JOIN polled USING (topic, "partition", "offset")
  WHERE epoch_us(ended) - epoch_us(began) > 60000000
), reached AS (
  SELECT *, max(ended) OVER (PARTITION BY group_id, topic, "partition" ORDER BY began, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM waits
), numbered AS (
  SELECT *, count_if(until IS NULL OR began > until) OVER (PARTITION BY group_id, topic, "partition"
                                                           ORDER BY began, "offset") AS stall FROM reached
)
SELECT group_id, topic, "partition", min(began) AS stalled_from, max(ended) AS stalled_to, count(*) AS records,
       max((epoch_us(ended) - epoch_us(began)) // 1000) AS longest_wait_ms
FROM numbered GROUP BY group_id, topic, "partition", stall
"""

CORRECTED_ALERT_COUNTS_SQL = READINGS_CTE + _GRACED + f"""
SELECT key, {_bucket_start('event_time', 5000)} AS window_start, {_bucket_end('event_time', 5000)} AS window_end,
       count(*) AS cnt, CAST(count_if(NOT kept) AS BIGINT) AS late_cnt
FROM judged GROUP BY ALL
"""

# The level is the number of stations in alert; each hour starts with a step of nothing.
STATIONS_IN_ALERT_SQL = READINGS_CTE + _KEYED + """
, newest AS (
  SELECT DISTINCT ON (key, event_time) key, epoch_us(event_time) AS moment, CAST(is_alert AS BIGINT) AS state
  FROM keyed ORDER BY key, event_time, "partition" DESC, "offset" DESC
), hours AS (
  SELECT unnest(generate_series(min(moment // 3600000000), max(moment // 3600000000))) AS h FROM newest
), steps AS (
  SELECT moment, state - coalesce(lag(state) OVER (PARTITION BY key ORDER BY moment), 0) AS step FROM newest
  UNION ALL SELECT h * 3600000000, 0 FROM hours
), levels AS (
  SELECT moment, sum(sum(step)) OVER (ORDER BY moment) AS level FROM steps GROUP BY moment
), firsts AS (
  SELECT min(moment) AS first_at FROM newest GROUP BY key
)
SELECT to_timestamp(0) + to_microseconds(h * 3600000000) AS "hour",
       (SELECT count(*) FROM firsts WHERE first_at < (h + 1) * 3600000000) AS stations,
       CAST(max(level) AS BIGINT) AS peak, CAST(arg_max(level, moment) AS BIGINT) AS at_end
FROM hours JOIN levels ON moment // 3600000000 = h GROUP BY h
"""

# Every sent alert leads to the first one of its station that comes at least six hours later.
ALERT_NOTIFICATIONS_SQL = ASSESSMENTS_CTE.replace("WITH arecs", "WITH RECURSIVE arecs", 1) + """
, warned AS (
  SELECT "partition", "offset", key, processing_time AS moment, warn_message,
         row_number() OVER (PARTITION BY key ORDER BY processing_time, "partition", "offset") AS place
  FROM poll_counted WHERE is_warn
), links AS (
  SELECT key, place, min(place) OVER (PARTITION BY key ORDER BY moment
                                      RANGE BETWEEN INTERVAL 6 HOUR FOLLOWING AND UNBOUNDED FOLLOWING) AS next_place
  FROM warned
), sent AS (
  SELECT key, CAST(1 AS BIGINT) AS place FROM warned WHERE place = 1
  UNION ALL SELECT s.key, l.next_place FROM sent s JOIN links l USING (key, place) WHERE l.next_place IS NOT NULL
), sizes AS (
  SELECT key, count(*) AS alerts FROM warned GROUP BY key
)
SELECT w."partition", w."offset", key, w.moment AS sent_at, w.warn_message,
       coalesce(lead(place) OVER (PARTITION BY key ORDER BY place), alerts + 1) - place - 1 AS held_back
FROM sent JOIN warned w USING (key, place) JOIN sizes USING (key)
"""
