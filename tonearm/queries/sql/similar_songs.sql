WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY song, artist) AS sessions
    FROM (SELECT DISTINCT userId, sessionId, song, artist FROM ${listens})
    WHERE sessionId IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
),
pairs AS (
    SELECT heard.song, heard.artist, other.song AS other_song, other.artist AS other_artist,
        count(*) AS shared_sessions,
        count(*) / (max(heard.sessions + other.sessions) - count(*)) AS similarity
    FROM heard JOIN heard AS other USING (userId, sessionId)
    WHERE heard.song <> other.song OR heard.artist <> other.artist
    GROUP BY ALL
    HAVING shared_sessions >= 2
)
SELECT song, artist,
    row_number() OVER (
        PARTITION BY song, artist ORDER BY similarity DESC, other_song, other_artist
    )::INT AS list_position,
    other_song, other_artist, shared_sessions, similarity
FROM pairs
QUALIFY list_position <= 5
