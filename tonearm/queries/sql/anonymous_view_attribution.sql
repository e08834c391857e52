WITH known AS ${page_views}
SELECT sessionId, itemInSession, ts, page, coalesce(next_user, previous_user) AS attributed_user,
    CASE
        WHEN next_user IS NOT NULL THEN 'next'
        WHEN previous_user IS NOT NULL THEN 'previous'
        ELSE 'none'
    END AS basis
FROM (
    SELECT *,
        (SELECT first(userId ORDER BY ts, userId) FROM known
            WHERE sessionId = guest.sessionId AND ts >= guest.ts) AS next_user,
        (SELECT first(userId ORDER BY ts DESC, userId) FROM known
            WHERE sessionId = guest.sessionId AND ts < guest.ts) AS previous_user
    FROM page_view_events AS guest
    WHERE userId IS NULL AND sessionId IS NOT NULL AND ts IS NOT NULL
)
