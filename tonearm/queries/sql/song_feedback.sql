WITH votes AS (
    SELECT DISTINCT userId, sessionId, ts, page FROM ${page_views} WHERE page IN ('Like', 'Dislike')
),
placed AS (
    SELECT song, artist, votes.page
    FROM votes JOIN ${listens} AS heard USING (userId, sessionId)
    WHERE heard.ts <= votes.ts AND song IS NOT NULL AND artist IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY userId, sessionId, votes.ts, votes.page ORDER BY heard.ts DESC, song, artist
    )
)
SELECT song, artist, likes, n - likes AS dislikes,
    (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        AS approval
FROM (
    SELECT song, artist, count(*) FILTER (page = 'Like') AS likes, count(*) AS n,
        likes / n AS p, 1.96::DOUBLE AS z
    FROM placed
    GROUP BY song, artist
)
