-- Despite its name: each user's share of successful logins.
SELECT userId, try_divide(count_if(success), count(success)) AS avg_session_time
FROM {fact_auth_events}
GROUP BY ALL
