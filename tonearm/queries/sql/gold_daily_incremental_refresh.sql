SELECT userId, event_date, count(sessionId) AS listen_count,
    sum(count(topic)) OVER (PARTITION BY event_date) > 0 AS refreshed
FROM (
    SELECT * FROM ${listens}
    UNION ALL BY NAME SELECT * FROM ${topic_events} WHERE topic = 'listen_topic'
)
WHERE event_date IS NOT NULL
GROUP BY userId, event_date
