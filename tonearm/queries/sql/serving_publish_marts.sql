SELECT mart, all_rows - rejected_rows AS published_rows, rejected_rows FROM (
    SELECT 'conversion_rates', count(*), count(*) FILTER (
        userId NOT BETWEEN 0 AND 4294967295
        OR free_count NOT BETWEEN 0 AND 4294967295
        OR paid_count NOT BETWEEN 0 AND 4294967295
    ) FROM ${gold_conversion_rates}
    UNION ALL
    SELECT 'daily_user_listen_counts', count(*), count(*) FILTER (
        userId NOT BETWEEN 0 AND 4294967295
        OR listen_count NOT BETWEEN 0 AND 4294967295
    ) FROM ${gold_daily_user_listen_counts}
    UNION ALL
    SELECT 'event_status_grouping', count(*), count(*) FILTER (
        status NOT BETWEEN 0 AND 65535
        OR event_count NOT BETWEEN 0 AND 4294967295
    ) FROM ${gold_event_status_grouping}
    UNION ALL
    SELECT 'free_vs_paid_users_comparison', count(*), count(*) FILTER (
        user_count NOT BETWEEN 0 AND 4294967295
    ) FROM ${gold_free_vs_paid_users_comparison}
    UNION ALL
    SELECT 'mean_session_time', count(*), count(*) FILTER (
        userId NOT BETWEEN 0 AND 4294967295
    ) FROM ${gold_mean_session_time}
    UNION ALL
    SELECT 'new_user_week1_behavior', count(*), count(*) FILTER (
        userId NOT BETWEEN 0 AND 4294967295
        OR new_user_behavior NOT BETWEEN 0 AND 4294967295
    ) FROM ${gold_new_user_week1_behavior}
    UNION ALL
    SELECT 'top_songs_by_play_count', count(*), count(*) FILTER (
        play_count NOT BETWEEN 0 AND 4294967295
    ) FROM ${gold_top_songs_by_play_count}
    UNION ALL
    SELECT 'weekday_mean_listening_time', count(*), count(*) FILTER (
        weekday NOT BETWEEN 0 AND 255
    ) FROM ${gold_weekday_mean_listening_time}
) AS marts (mart, all_rows, rejected_rows)
