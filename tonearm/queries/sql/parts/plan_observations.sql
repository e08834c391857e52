-- The plan of a user at each instant at which it was seen; paid wins over free.
SELECT userId, ts, event_date, max(level) AS level
FROM ${events}
WHERE kind IN ('auth', 'status_change') AND level IN ('free', 'paid')
    AND userId IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
