SELECT
    heard.userId,
    coalesce(periods.level, 'unknown') AS level_in_force,
    count(*) AS listens,
    count(*) FILTER (heard.level IS DISTINCT FROM coalesce(periods.level, 'unknown')) AS mismatches,
    sum(duration) AS listening_seconds
FROM ${listens} AS heard
LEFT JOIN ${dim_user_history} AS periods
    ON heard.userId = periods.userId AND ts >= valid_from AND (is_current OR ts < valid_to)
GROUP BY ALL
