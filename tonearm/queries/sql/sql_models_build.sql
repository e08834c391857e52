SELECT * FROM (
    SELECT 'dim_user', 'view', count(*), NULL FROM ${silver_dim_user_distinct}
    UNION ALL
    SELECT 'dim_song', 'view', count(*), NULL FROM ${silver_dim_song_distinct}
    UNION ALL
    SELECT 'dim_location', 'view', count(*), NULL FROM ${silver_dim_location_distinct}
    UNION ALL
    SELECT 'dim_time', 'view', count(*), NULL FROM ${silver_dim_time_distinct}
    UNION ALL
    SELECT 'fact_auth_events', 'view', count(*), NULL FROM ${silver_fact_auth_events}
    UNION ALL
    SELECT 'fact_listen_events', 'view', count(*), NULL FROM ${silver_fact_listen_events}
    UNION ALL
    SELECT 'fact_page_view_events', 'view', count(*), NULL FROM ${silver_fact_page_view_events}
    UNION ALL
    SELECT 'conversion_rates', 'table', count(*), sum(conversion_rate)::DOUBLE
    FROM ${gold_conversion_rates_decimal}
    UNION ALL
    SELECT 'daily_user_listen_counts', 'table', count(*), sum(listen_count)::DOUBLE
    FROM ${gold_daily_listens_distinct_time}
    UNION ALL
    SELECT 'event_status_grouping', 'table', count(*), sum(event_count)::DOUBLE
    FROM ${gold_event_status_grouping}
    UNION ALL
    SELECT 'free_vs_paid_users_comparison', 'table', count(*), sum(user_count)::DOUBLE
    FROM ${gold_free_vs_paid_distinct_dim}
    UNION ALL
    SELECT 'mean_session_time', 'table', count(*), sum(avg_session_time)::DOUBLE
    FROM ${gold_mean_session_time}
    UNION ALL
    SELECT 'new_user_week1_behavior', 'table', count(*), sum(new_user_behavior)::DOUBLE
    FROM ${gold_new_user_week1_distinct_dim}
    UNION ALL
    SELECT 'top_songs_by_play_count', 'table', count(*), sum(play_count)::DOUBLE
    FROM ${gold_top_songs_by_play_count}
    UNION ALL
    SELECT 'weekday_mean_listening_time', 'table', count(*), sum(mean_listening_time)::DOUBLE
    FROM ${gold_weekday_mean_listening_time}
) AS models (model, materialized, row_count, total)
