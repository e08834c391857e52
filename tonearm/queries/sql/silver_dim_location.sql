-- When all events arrive in one batch, the earliest of each key wins.
SELECT city, state, zip, lon, lat
FROM ${logins}
QUALIFY row_number() OVER (PARTITION BY city, state, zip ORDER BY ts, lon, lat) = 1
