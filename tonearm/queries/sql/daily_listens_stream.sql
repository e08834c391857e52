SELECT userId, event_date, count(sessionId) AS listen_count
FROM ${topic_events}
WHERE timely AND topic = 'listen_topic'
GROUP BY ALL
