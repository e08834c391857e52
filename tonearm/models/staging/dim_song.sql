-- Every song, once for each duration that it was reported with.
SELECT DISTINCT song, artist, duration
FROM {listen_events}
WHERE userId IS NOT NULL
