WITH arrived AS (SELECT * FROM ${topic_events} WHERE topic <> 'status_change_topic')
SELECT
    userId, year(ts_ts)::INT AS year, month(ts_ts)::SMALLINT AS month, day(ts_ts)::SMALLINT AS day,
    count(sessionId) AS listen_count
FROM arrived JOIN (SELECT DISTINCT ts, ts_ts FROM arrived) USING (ts_ts)
WHERE topic = 'listen_topic' AND userId BETWEEN 0 AND 4294967295
GROUP BY ALL
HAVING listen_count <= 4294967295
