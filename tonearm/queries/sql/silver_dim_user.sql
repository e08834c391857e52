-- When all events arrive in one batch, the earliest of each key wins.
SELECT userId, firstName, lastName, gender, level, registration
FROM ${logins}
QUALIFY row_number() OVER (
    PARTITION BY userId ORDER BY ts, firstName, lastName, gender, level, registration
) = 1
