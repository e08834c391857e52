SELECT userId, year(ts_ts)::INT AS year, month(ts_ts)::INT AS month, day(ts_ts)::INT AS day,
    count(*) AS listen_count
FROM ${listens}
GROUP BY ALL
