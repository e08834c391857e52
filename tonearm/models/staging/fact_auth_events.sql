-- Every login attempt that has a user. A time outside the years 1 to 9999 has no timestamp.
SELECT
    ts,
    timestamp_seconds(if(ts BETWEEN -62135596800000 AND 253402300799999, ts DIV 1000, NULL))
        AS ts_ts,
    userId, sessionId, level, success
FROM {auth_events}
WHERE userId IS NOT NULL
