SELECT userId, sessionId, itemInSession, ts, song, artist, duration, level, origin
FROM (
    SELECT *, 'stored' AS origin FROM ${listens}
    UNION ALL BY NAME
    SELECT *, 'inserted' AS origin FROM ${topic_events} WHERE topic = 'listen_topic'
)
QUALIFY row_number() OVER (
    PARTITION BY userId, sessionId, itemInSession, ts
    ORDER BY origin = 'inserted', song, artist, duration, level
) = 1
