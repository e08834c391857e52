WITH seconds AS (
    SELECT make_timestamp(second * 1000000) AS moment, count(*) AS playing
    FROM (
        SELECT unnest(range(
            ceil(ts / 1000)::BIGINT, ceil((ts + floor(heard_seconds * 1000 + 0.5)) / 1000)::BIGINT
        )) AS second
        FROM ${listen_playbacks}
        WHERE ts BETWEEN -62135596800000 AND 253402300799999
    )
    GROUP BY second
)
SELECT moment::DATE AS event_date,
    max(playing) AS peak_streams,
    first(moment ORDER BY playing DESC, moment) AS peak_at
FROM seconds
WHERE year(moment) <= 9999
GROUP BY ALL
