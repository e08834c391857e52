SELECT userId, year, month, day, count(sessionId) AS listen_count
FROM ${listens} JOIN ${silver_dim_time_distinct} USING (ts_ts)
GROUP BY ALL
