SELECT 'dim_user' AS table_name, count(*) AS row_count, count(DISTINCT userId) AS user_count
FROM ${silver_dim_user}
UNION ALL
SELECT 'dim_song', count(*), NULL
FROM ${silver_dim_song}
UNION ALL
SELECT 'dim_location', count(*), NULL
FROM ${silver_dim_location}
UNION ALL
SELECT 'dim_time', count(*), NULL
FROM ${silver_dim_time}
UNION ALL
SELECT 'fact_auth_events', count(*), count(DISTINCT userId)
FROM ${silver_fact_auth_events}
UNION ALL
SELECT 'fact_listen_events', count(*), count(DISTINCT userId)
FROM ${silver_fact_listen_events}
UNION ALL
SELECT 'fact_page_view_events', count(*), count(DISTINCT userId)
FROM ${silver_fact_page_view_events}
