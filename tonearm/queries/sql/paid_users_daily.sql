WITH seen AS (SELECT * FROM ${plan_observations} WHERE event_date IS NOT NULL),
standing AS (
    SELECT
        days.event_date,
        userId,
        arg_max(level, ts) = 'paid' AS paying,
        coalesce(arg_max(level, ts) FILTER (seen.event_date < days.event_date) = 'paid', false)
            AS was_paying
    FROM (SELECT DISTINCT event_date FROM seen) AS days
    JOIN seen ON seen.event_date <= days.event_date
    GROUP BY ALL
)
SELECT
    event_date,
    count(*) FILTER (paying AND NOT was_paying) AS gained,
    count(*) FILTER (was_paying AND NOT paying) AS lost,
    count(*) FILTER (paying) AS paid_users
FROM standing
GROUP BY ALL
