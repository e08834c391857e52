SELECT
    ts, sessionId,
    level, itemInSession, city, zip, state, userAgent, lon, lat,
    userId, lastName, firstName, gender, registration, success
FROM ${decoded_messages}
WHERE topic = 'auth_topic'
