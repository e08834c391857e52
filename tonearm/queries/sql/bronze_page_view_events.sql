SELECT
    ts, sessionId, page, auth, method, status,
    level, itemInSession, city, zip, state, userAgent, lon, lat,
    userId, lastName, firstName, gender, registration
FROM ${decoded_messages}
WHERE topic = 'page_view_topic'
