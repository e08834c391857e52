WITH cells AS (
    SELECT 'auth_topic' AS topic, * FROM (SELECT COLUMNS(*)::VARCHAR FROM auth_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'listen_topic' AS topic, * FROM (SELECT COLUMNS(*)::VARCHAR FROM listen_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'page_view_topic' AS topic, * FROM (SELECT COLUMNS(*)::VARCHAR FROM page_view_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'status_change_topic' AS topic, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM status_change_events)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT
        replace(topic, '_topic', '_events') AS table_name,
        column_name,
        CASE WHEN column_type = 'DOUBLE' AND cell = '-0.0' THEN '0.0' ELSE cell END AS content,
        count(cells.topic) AS n
    FROM ${declared_fields} LEFT JOIN cells USING (topic, column_name)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (content IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (replace(content, ' ', '') = ''), 0)::BIGINT AS blank_count,
    count(content) AS distinct_count,
    coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_value_count
FROM counts
GROUP BY ALL
