SELECT song, artist, plays,
    first(song) OVER spellings AS canonical_song,
    first(artist) OVER spellings AS canonical_artist,
    (sum(plays) OVER spellings)::BIGINT AS canonical_plays
FROM (
    SELECT song, artist, count(*) AS plays
    FROM ${listens}
    WHERE song IS NOT NULL AND artist IS NOT NULL
    GROUP BY ALL
)
WINDOW spellings AS (
    PARTITION BY lower(nfc_normalize(trim(song, ' '))), lower(nfc_normalize(trim(artist, ' ')))
    ORDER BY plays DESC, song, artist
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
