-- Plays that have a session, for every title and unranked.
SELECT song, count(sessionId) AS play_count
FROM {fact_listen_events}
GROUP BY ALL
