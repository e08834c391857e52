-- All four bronze tables, with each event's second, timestamp and date.
SELECT
    *,
    CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN ts // 1000 END AS sec,
    make_timestamp(sec * 1000000) AS ts_ts,
    ts_ts::DATE AS event_date
FROM (
    SELECT 'auth' AS kind, * FROM auth_events
    UNION ALL BY NAME SELECT 'listen' AS kind, * FROM listen_events
    UNION ALL BY NAME SELECT 'page_view' AS kind, * FROM page_view_events
    UNION ALL BY NAME SELECT 'status_change' AS kind, * FROM status_change_events
)
