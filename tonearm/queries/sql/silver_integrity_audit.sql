WITH logins AS ${logins}, listens AS ${listens}, page_views AS ${page_views}
SELECT 'listen_unknown_user' AS check_name, count(*) AS checked,
    count(*) FILTER (userId NOT IN (SELECT userId FROM logins)) AS failed
FROM listens
UNION ALL
SELECT 'page_view_unknown_user', count(*),
    count(*) FILTER (userId NOT IN (SELECT userId FROM logins))
FROM page_views
UNION ALL
SELECT 'listen_unknown_location', count(*), count(*) FILTER (
    json_array(city, state, zip) NOT IN (SELECT json_array(city, state, zip) FROM logins)
)
FROM listens
UNION ALL
SELECT 'listen_repeated', count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listens))
FROM listens
UNION ALL
SELECT 'user_conflict', count(*), count(*) FILTER (n > 1)
FROM (
    SELECT count(DISTINCT (firstName, lastName, gender, level, registration)) AS n
    FROM logins GROUP BY userId
)
UNION ALL
SELECT 'location_conflict', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(DISTINCT (lon, lat)) AS n FROM logins GROUP BY city, state, zip)
UNION ALL
SELECT 'song_conflict', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(DISTINCT row(duration)) AS n FROM listens GROUP BY song, artist)
