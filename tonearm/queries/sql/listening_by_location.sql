WITH places AS (
    SELECT city, state, zip, count(*) AS listens, count(DISTINCT userId) AS listeners,
        first(artist ORDER BY plays DESC, artist) FILTER (artist IS NOT NULL) AS top_artist
    FROM (SELECT *, count(*) OVER (PARTITION BY city, state, zip, artist) AS plays FROM ${listens})
    GROUP BY ALL
)
SELECT places.city, places.state, places.zip, lon, lat, listens, listeners, top_artist
FROM places
LEFT JOIN ${silver_dim_location} AS known
    ON places.city IS NOT DISTINCT FROM known.city
    AND places.state IS NOT DISTINCT FROM known.state
    AND places.zip IS NOT DISTINCT FROM known.zip
