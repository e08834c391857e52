WITH views AS (
    SELECT *, sessionId IS NOT NULL AND itemInSession IS NOT NULL AS has_number,
        has_number AND itemInSession BETWEEN 0 AND 2147483647 AS placed
    FROM ${events}
    WHERE kind = 'page_view'
),
sessions AS (
    SELECT first(event_date ORDER BY on_date DESC, event_date) AS event_date,
        count(*) AS copies,
        count(DISTINCT itemInSession) AS received,
        max(itemInSession) + 1 AS sent
    FROM (
        SELECT *, count(event_date) OVER (PARTITION BY sessionId, event_date) AS on_date
        FROM views WHERE placed
    )
    GROUP BY sessionId
),
strays AS (
    SELECT DISTINCT event_date, ts, userId, sessionId, itemInSession, page, has_number
    FROM views WHERE NOT placed
)
SELECT event_date,
    count(sent) AS sessions,
    count(*) FILTER (sent > received) AS incomplete_sessions,
    coalesce(sum(received), 0)::BIGINT AS received_views,
    coalesce(sum(copies - received), 0)::BIGINT AS repeated_views,
    coalesce(sum(sent - received), 0)::BIGINT AS gaps,
    count(*) FILTER (NOT has_number) AS unnumbered_views,
    count(*) FILTER (has_number) AS misnumbered_views,
    greatest(gaps - unnumbered_views - misnumbered_views, 0) AS lost_views,
    lost_views / sum(sent) AS loss_rate
FROM (FROM sessions UNION ALL BY NAME FROM strays)
GROUP BY event_date
