SELECT
    isodow(event_date)::INT AS iso_weekday,
    count(*) AS listens,
    avg(duration) AS mean_listening_time,
    sum(duration) / count(DISTINCT (userId, event_date)) AS seconds_per_user_day
FROM ${listens}
WHERE event_date IS NOT NULL
GROUP BY ALL
