-- When all events arrive in one batch, the earliest of each key wins.
SELECT song, artist, duration
FROM ${listens}
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY ts, duration) = 1
