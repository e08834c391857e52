-- Listens per plan, each counted once for every version of its user.
WITH per_user AS (
    SELECT userId, count(*) AS listens
    FROM {fact_listen_events}
    GROUP BY ALL
)
SELECT level, sum(listens) AS user_count
FROM {dim_user} AS versions
JOIN per_user ON versions.userId <=> per_user.userId
GROUP BY ALL
