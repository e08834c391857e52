WITH standings AS (
    SELECT week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song, artist)::INT
            AS chart_position,
        song, artist, count(*) AS play_count, count(DISTINCT userId) AS listeners
    FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM ${listens})
    WHERE week_start IS NOT NULL AND sessionId IS NOT NULL
        AND song IS NOT NULL AND artist IS NOT NULL
    GROUP BY week_start, song, artist
)
SELECT standings.*, earlier.chart_position AS previous_position
FROM standings
LEFT JOIN standings AS earlier
    ON earlier.week_start = standings.week_start - 7
    AND earlier.song = standings.song AND earlier.artist = standings.artist
WHERE standings.chart_position <= 10
