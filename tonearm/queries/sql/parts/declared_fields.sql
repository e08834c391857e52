-- The fields that the bronze table of each topic declares.
SELECT 'auth_topic' AS topic, column_name, column_type FROM (DESCRIBE auth_events)
UNION ALL SELECT 'listen_topic', column_name, column_type FROM (DESCRIBE listen_events)
UNION ALL SELECT 'page_view_topic', column_name, column_type FROM (DESCRIBE page_view_events)
UNION ALL SELECT 'status_change_topic', column_name, column_type
    FROM (DESCRIBE status_change_events)
