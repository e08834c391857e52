SELECT userId, count(sessionId) AS new_user_behavior
FROM ${logins} JOIN ${silver_dim_user} AS users USING (userId)
WHERE sec::HUGEINT - users.registration <= 604800
GROUP BY ALL
