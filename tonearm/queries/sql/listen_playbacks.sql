SELECT userId, sessionId, itemInSession, ts, song, artist, duration, level,
    CASE WHEN duration > 0 AND NOT isnan(duration) AND least(until_next, duration) <= 86400
        THEN least(until_next, duration) END AS heard_seconds,
    CASE WHEN heard_seconds IS NOT NULL THEN until_next < duration - 5 END AS skipped
FROM (
    SELECT *, (
        lead(start) OVER (PARTITION BY sessionId ORDER BY start, itemInSession, userId) - start
    ) / 1000 AS until_next
    FROM (
        SELECT *, CASE WHEN sessionId IS NOT NULL AND ts_ts IS NOT NULL THEN ts END AS start
        FROM ${events}
        WHERE kind = 'listen' AND coalesce(userId, sessionId, itemInSession, ts) IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY userId, sessionId, itemInSession, ts ORDER BY song, artist, duration, level
        )
    )
)
