SELECT row_number() OVER (ORDER BY count(*) DESC, song)::INT AS chart_position,
    song, count(*) AS play_count
FROM ${listens}
WHERE sessionId IS NOT NULL AND song IS NOT NULL
GROUP BY song
QUALIFY chart_position <= 100
