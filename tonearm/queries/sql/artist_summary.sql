SELECT
    artist,
    count(*) AS plays,
    count(DISTINCT userId) AS listeners,
    count(DISTINCT song) AS songs,
    sum(duration) AS listening_seconds,
    count(*) FILTER (level = 'paid') / count(*) AS paid_share,
    first(song ORDER BY song_plays DESC, song) FILTER (song IS NOT NULL) AS top_song
FROM (SELECT *, count(*) OVER (PARTITION BY artist, song) AS song_plays FROM ${listens})
WHERE artist IS NOT NULL
GROUP BY ALL
