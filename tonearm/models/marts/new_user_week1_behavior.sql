-- Logins whose epoch second is at most seven days above the registration as stored, each counted
-- once for every such version of its user.
--
-- Joining a user's logins to their versions would pair them all. Instead both are placed on one
-- axis, where a login counts the versions at or above it. The axis is cut into slices, so that no
-- user is sorted in one task.
WITH marks AS (
    SELECT userId, registration AS position, 1 AS version, NULL AS login
    FROM {dim_user}
    UNION ALL
    SELECT userId, unix_seconds(ts_ts) - 7 * 86400, 0, int(sessionId IS NOT NULL)
    FROM {fact_auth_events}
),
points AS (
    SELECT userId, position, position DIV 1000000 AS slice,
        sum(version) AS versions, sum(login) AS logins
    FROM marks
    WHERE position IS NOT NULL
    GROUP BY userId, position
),
slices AS (
    SELECT userId, slice, sum(versions) AS versions, sum(logins) AS logins,
        sum(logins * nullif(versions_above, 0)) AS pairs_within
    FROM (
        SELECT *,
            sum(versions) OVER (PARTITION BY userId, slice ORDER BY position DESC) AS versions_above
        FROM points
    )
    GROUP BY ALL
),
pairs AS (
    SELECT userId, explode(array(pairs_within, logins * nullif(versions_above, 0))) AS pair_count
    FROM (
        SELECT *,
            sum(versions) OVER (PARTITION BY userId ORDER BY slice DESC) - versions
                AS versions_above
        FROM slices
    )
)
-- A null count means that there is no pair; 0 means pairs whose logins have no session.
SELECT userId, sum(pair_count) AS new_user_behavior
FROM pairs
WHERE pair_count IS NOT NULL
GROUP BY ALL
