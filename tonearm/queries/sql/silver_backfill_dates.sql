SELECT event_date, count(kind) AS rows_before, count(*) AS rows_after
FROM (
    SELECT * FROM ${page_views}
    UNION ALL BY NAME
    SELECT * FROM ${topic_events}
    WHERE topic = 'page_view_topic' AND event_date BETWEEN '2026-02-01' AND '2026-02-15'
)
GROUP BY ALL
