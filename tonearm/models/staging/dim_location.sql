-- Every place of a login, once for each pair of coordinates that it was reported with.
SELECT DISTINCT city, state, zip, lon, lat
FROM {auth_events}
WHERE userId IS NOT NULL
