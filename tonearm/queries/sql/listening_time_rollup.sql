SELECT
    CASE grouping(year, month, day, hour)
        WHEN 0 THEN 'hour' WHEN 1 THEN 'day' WHEN 3 THEN 'month' WHEN 7 THEN 'year' ELSE 'all'
    END AS grain,
    year, month, day, hour,
    count(*) AS listens,
    count(DISTINCT userId) AS listeners,
    sum(duration) AS listening_seconds
FROM ${listens} JOIN ${silver_dim_time} USING (ts, ts_ts)
GROUP BY ROLLUP (year, month, day, hour)
HAVING listens > 0
