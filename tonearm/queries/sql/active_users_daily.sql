WITH active AS (SELECT DISTINCT userId, event_date AS day FROM ${activity})
SELECT
    event_date,
    count(DISTINCT userId) FILTER (day = event_date) AS daily_users,
    count(DISTINCT userId) FILTER (day > event_date - 7) AS weekly_users,
    count(DISTINCT userId) AS monthly_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
