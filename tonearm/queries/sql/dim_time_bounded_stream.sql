SELECT DISTINCT
    ts, ts_ts, year(ts_ts)::INT AS year, month(ts_ts)::INT AS month, day(ts_ts)::INT AS day,
    hour(ts_ts)::INT AS hour, minute(ts_ts)::INT AS minute
FROM ${topic_events}
WHERE timely AND topic <> 'status_change_topic'
