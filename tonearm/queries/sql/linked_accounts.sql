WITH RECURSIVE
seen AS (SELECT DISTINCT userId, sessionId FROM ${activity}),
links AS (
    SELECT DISTINCT seen.userId, other.userId AS partner
    FROM seen JOIN seen AS other USING (sessionId)
),
reach (userId, origin) AS (
    SELECT userId, userId FROM seen
    UNION
    SELECT partner, origin FROM reach JOIN links USING (userId) WHERE partner > origin
)
SELECT userId, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY userId
