WITH RECURSIVE
steps (step, page) AS (VALUES (1, 'Play'), (2, 'Advert'), (3, 'Upgrade'), (4, 'Confirm Upgrade')),
views AS (
    SELECT userId, sessionId, ts, step FROM ${page_views} JOIN steps USING (page)
    WHERE sessionId IS NOT NULL AND ts IS NOT NULL
),
reached AS (
    SELECT * FROM views WHERE step = 1
    UNION
    SELECT views.* FROM views JOIN reached USING (userId, sessionId)
    WHERE views.step = reached.step + 1 AND views.ts > reached.ts
)
SELECT step, page, count(userId) AS sessions, count(DISTINCT userId) AS user_count,
    count(userId) / nullif(lag(count(userId)) OVER (ORDER BY step), 0) AS share_of_previous
FROM steps LEFT JOIN (SELECT DISTINCT userId, sessionId, step FROM reached) USING (step)
GROUP BY step, page
