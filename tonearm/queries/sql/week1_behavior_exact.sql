SELECT
    userId,
    users.registration,
    count(sessionId) FILTER (kind = 'auth') AS auth_count,
    count(sessionId) FILTER (kind = 'listen') AS listen_count,
    count(sessionId) FILTER (kind = 'page_view') AS page_view_count
FROM ${activity} JOIN ${silver_dim_user} AS users USING (userId)
WHERE ts::HUGEINT - users.registration BETWEEN 0 AND 604800000
GROUP BY ALL
