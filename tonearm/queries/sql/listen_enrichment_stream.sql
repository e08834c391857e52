WITH history AS ${listens}
SELECT
    partition_id, msg_offset, userId, song, artist,
    userId IN (SELECT userId FROM ${logins}) AS known_user,
    EXISTS (
        FROM history
        WHERE song IS NOT DISTINCT FROM live.song AND artist IS NOT DISTINCT FROM live.artist
    ) AS known_song,
    (
        SELECT count(*) FROM history
        WHERE song IS NOT DISTINCT FROM live.song AND artist IS NOT DISTINCT FROM live.artist
            AND userId = live.userId
    ) AS earlier_plays
FROM ${topic_events} AS live
WHERE topic = 'listen_topic'
