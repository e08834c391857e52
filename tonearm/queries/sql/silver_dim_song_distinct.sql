SELECT song, artist, duration FROM ${listens} GROUP BY ALL
