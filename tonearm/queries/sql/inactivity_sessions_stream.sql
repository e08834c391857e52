WITH marked AS (
    SELECT *, ts::HUGEINT - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 AS after_pause
    FROM ${page_views}
    WHERE ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userId ORDER BY ts) AS visit
    FROM marked
)
SELECT userId, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS page_views,
    count(*) FILTER (page = 'Play') AS plays
FROM numbered
GROUP BY userId, visit
