SELECT song, artist,
    count(*) AS plays,
    count(skipped) AS judged_plays,
    count(*) FILTER (skipped) AS skips,
    avg(skipped::INT) AS skip_rate,
    avg(heard_seconds / duration) FILTER (skipped IS NOT NULL) AS mean_completion
FROM ${listen_playbacks}
WHERE song IS NOT NULL AND artist IS NOT NULL
GROUP BY song, artist
