SELECT month_start, artist,
    count(*) AS payable_plays,
    count(DISTINCT userId) AS listeners,
    sum(1 / month_plays) AS pro_rata_share,
    sum(1 / user_plays / month_users) AS user_centric_share
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY month_start) AS month_plays,
        count(DISTINCT userId) OVER (PARTITION BY month_start) AS month_users,
        count(*) OVER (PARTITION BY month_start, userId) AS user_plays
    FROM (
        SELECT *, CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999
            THEN date_trunc('month', make_timestamp(ts // 1000 * 1000000))::DATE END AS month_start
        FROM ${listen_playbacks}
        WHERE level = 'paid' AND heard_seconds >= 30 AND artist IS NOT NULL AND userId IS NOT NULL
    )
)
GROUP BY month_start, artist
