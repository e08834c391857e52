-- Despite its name: the mean song duration per ISO week number, in UTC.
SELECT
    weekofyear(date_from_unix_date(int(floor(unix_seconds(ts_ts) / 86400)))) AS weekday,
    avg(duration) AS mean_listening_time
FROM {fact_listen_events}
GROUP BY ALL
