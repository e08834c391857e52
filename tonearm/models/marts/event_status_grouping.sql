-- Page views that have a session, per HTTP status.
SELECT status, count(sessionId) AS event_count
FROM {fact_page_view_events}
GROUP BY ALL
