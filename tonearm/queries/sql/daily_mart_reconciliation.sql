WITH weights AS (
    SELECT sec,
        count(DISTINCT ts) FILTER (userId IS NOT NULL) AS job_weight,
        count(DISTINCT ts) AS sql_weight
    FROM ${events}
    WHERE kind <> 'status_change'
    GROUP BY ALL
)
SELECT
    event_date,
    count(*) AS true_count,
    sum(job_weight)::BIGINT AS job_count,
    sum(sql_weight)::BIGINT AS sql_count,
    count(DISTINCT userId) FILTER (job_weight > 1) AS users_overcounted
FROM ${listens} JOIN weights USING (sec)
WHERE sessionId IS NOT NULL
GROUP BY ALL
