SELECT
    artist, song, duration, ts, sessionId, auth,
    level, itemInSession, city, zip, state, userAgent, lon, lat,
    userId, lastName, firstName, gender, registration
FROM ${decoded_messages}
WHERE topic = 'listen_topic'
