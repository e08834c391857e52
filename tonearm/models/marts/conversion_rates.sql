-- Each user's logins per plan, and the paid share rounded half up to 16 decimal places.
-- The rounding is done in whole numbers, because a decimal division would round twice.
WITH logins AS (
    SELECT userId, count_if(level = 'free') AS free_count, count_if(level = 'paid') AS paid_count
    FROM {fact_auth_events}
    GROUP BY userId
),
scaled AS (
    SELECT
        *,
        nullif(free_count + paid_count, 0) AS total,
        paid_count * 10000000000000000BD + total DIV 2 AS numerator
    FROM logins
)
SELECT
    userId,
    free_count,
    paid_count,
    CAST((numerator DIV total) * 0.0000000000000001 AS DECIMAL(38, 16)) AS conversion_rate
FROM scaled
