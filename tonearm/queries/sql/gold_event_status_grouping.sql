SELECT status, count(sessionId) AS event_count FROM ${page_views} GROUP BY ALL
