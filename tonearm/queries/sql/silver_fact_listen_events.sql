SELECT ts, ts_ts, userId, sessionId, song, artist, duration, level FROM ${listens}
