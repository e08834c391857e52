SELECT userId, firstName, lastName, gender, level, registration, ts AS updated_ts,
    count(kind) OVER (PARTITION BY userId) = 0 AS is_new
FROM (
    SELECT * FROM ${events} WHERE kind IN ('auth', 'status_change')
    UNION ALL BY NAME
    SELECT * FROM ${topic_events} WHERE topic IN ('auth_topic', 'status_change_topic')
)
WHERE userId IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userId
    ORDER BY ts DESC, firstName DESC, lastName DESC, gender DESC, level DESC, registration DESC
) = 1
