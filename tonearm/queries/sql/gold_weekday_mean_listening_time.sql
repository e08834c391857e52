SELECT week(ts_ts)::INT AS weekday, avg(duration) AS mean_listening_time
FROM ${listens}
GROUP BY ALL
