-- All four topics. `doc` is the payload if it is a UTF-8 JSON object.
SELECT
    *,
    try(decode(value)) AS text,
    CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
FROM (
    SELECT 'auth_topic' AS topic, * FROM auth_topic
    UNION ALL BY NAME SELECT 'listen_topic' AS topic, * FROM listen_topic
    UNION ALL BY NAME SELECT 'page_view_topic' AS topic, * FROM page_view_topic
    UNION ALL BY NAME SELECT 'status_change_topic' AS topic, * FROM status_change_topic
)
