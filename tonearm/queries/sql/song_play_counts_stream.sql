SELECT
    song,
    artist,
    count(sessionId) AS play_count,
    count(sessionId) FILTER (level = 'paid') AS paid_play_count,
    max(ts) AS last_played_ts
FROM ${listens}
GROUP BY ALL
