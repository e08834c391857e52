SELECT
    from_page,
    to_page,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
    avg(gap_ms) / 1000 AS mean_gap_seconds
FROM (
    SELECT page AS from_page, lead(page) OVER later AS to_page,
        lead(ts::HUGEINT) OVER later - ts AS gap_ms
    FROM (SELECT DISTINCT sessionId, ts, itemInSession, page FROM page_view_events)
    WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
    WINDOW later AS (PARTITION BY sessionId ORDER BY ts, itemInSession, page)
)
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
