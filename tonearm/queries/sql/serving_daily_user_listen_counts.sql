SELECT userId, year, month::SMALLINT AS month, day::SMALLINT AS day, listen_count
FROM ${gold_daily_user_listen_counts}
WHERE userId BETWEEN 0 AND 4294967295 AND listen_count <= 4294967295
