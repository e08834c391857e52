-- Every event millisecond, those of anonymous events too. The calendar fields come from
-- arithmetic on the epoch second, so they are UTC whatever the reader's time zone.
WITH seconds AS (
    SELECT
        ts,
        if(ts BETWEEN -62135596800000 AND 253402300799999, ts DIV 1000, NULL) AS epoch_second,
        date_from_unix_date(int(floor(epoch_second / 86400))) AS utc_date
    FROM (
        SELECT ts FROM {auth_events}
        UNION SELECT ts FROM {listen_events}
        UNION SELECT ts FROM {page_view_events}
    )
)
SELECT
    ts,
    timestamp_seconds(epoch_second) AS ts_ts,
    year(utc_date) AS year,
    month(utc_date) AS month,
    day(utc_date) AS day,
    int(pmod(epoch_second, 86400) DIV 3600) AS hour,
    int(pmod(epoch_second, 3600) DIV 60) AS minute
FROM seconds
