SELECT DISTINCT heard.sessionId, heard.itemInSession,
    heard.ts AS listen_ts, asked.ts AS view_ts, status
FROM listen_events AS heard
LEFT JOIN page_view_events AS asked
    ON page = 'Play'
    AND heard.sessionId = asked.sessionId
    AND heard.itemInSession = asked.itemInSession
    AND abs(heard.ts::HUGEINT - asked.ts) <= 5000
WHERE heard.sessionId IS NOT NULL AND heard.itemInSession IS NOT NULL AND heard.ts IS NOT NULL
