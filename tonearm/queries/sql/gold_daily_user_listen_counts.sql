SELECT userId, year, month, day, count(sessionId) AS listen_count
FROM ${listens} JOIN ${silver_dim_time} USING (ts_ts)
GROUP BY ALL
