SELECT
    level,
    count(DISTINCT userId) AS user_count,
    count(*) AS listens,
    listens / user_count AS listens_per_user,
    sum(duration) AS listening_seconds
FROM ${listens}
GROUP BY level
