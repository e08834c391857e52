SELECT
    userId, level, ts AS valid_from,
    lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT * FROM ${plan_observations}
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userId ORDER BY ts)
)
