SELECT song, count(sessionId) AS play_count FROM ${listens} GROUP BY ALL
