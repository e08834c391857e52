SELECT * EXCLUDE (pages), pages[1] AS entry_page, pages[-1] AS exit_page
FROM (
    SELECT
        userId,
        sessionId,
        min(ts) AS start_ts,
        max(ts) AS end_ts,
        count(*) FILTER (kind = 'auth') AS auth_count,
        count(*) FILTER (kind = 'listen') AS listen_count,
        count(*) FILTER (kind = 'page_view') AS page_view_count,
        sum(duration) AS listening_seconds,
        list(page ORDER BY ts, itemInSession, page) FILTER (page IS NOT NULL) AS pages
    FROM ${activity}
    WHERE sessionId IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
