SELECT * FROM (
    SELECT 'conversion_rates', userId::VARCHAR,
        'free_count', free_count::DOUBLE FROM ${gold_conversion_rates}
    UNION ALL
    SELECT 'conversion_rates', userId::VARCHAR,
        'paid_count', paid_count::DOUBLE FROM ${gold_conversion_rates}
    UNION ALL
    SELECT 'conversion_rates', userId::VARCHAR,
        'conversion_rate', conversion_rate::DOUBLE FROM ${gold_conversion_rates}
    UNION ALL
    SELECT 'daily_user_listen_counts', concat_ws('|', userId, year, month, day)::VARCHAR,
        'listen_count', listen_count::DOUBLE FROM ${gold_daily_user_listen_counts}
    UNION ALL
    SELECT 'event_status_grouping', status::VARCHAR,
        'event_count', event_count::DOUBLE FROM ${gold_event_status_grouping}
    UNION ALL
    SELECT 'free_vs_paid_users_comparison', level::VARCHAR,
        'user_count', user_count::DOUBLE FROM ${gold_free_vs_paid_users_comparison}
    UNION ALL
    SELECT 'mean_session_time', userId::VARCHAR,
        'avg_session_time', avg_session_time::DOUBLE FROM ${gold_mean_session_time}
    UNION ALL
    SELECT 'new_user_week1_behavior', userId::VARCHAR,
        'new_user_behavior', new_user_behavior::DOUBLE FROM ${gold_new_user_week1_behavior}
    UNION ALL
    SELECT 'top_songs_by_play_count', song::VARCHAR,
        'play_count', play_count::DOUBLE FROM ${gold_top_songs_by_play_count}
    UNION ALL
    SELECT 'weekday_mean_listening_time', weekday::VARCHAR,
        'mean_listening_time', mean_listening_time::DOUBLE FROM ${gold_weekday_mean_listening_time}
) AS figures (mart, group_key, measure, measure_value)
