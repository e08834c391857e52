WITH fields AS (
    SELECT topic, arrived_at,
        unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS found
    FROM ${messages}
)
SELECT
    fields.topic,
    field_name,
    CASE
        WHEN found = 'VARCHAR' THEN 'string'
        WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(found)
    END AS json_type,
    column_name IS NOT NULL AS declared,
    count(*) AS messages,
    min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen
FROM fields
LEFT JOIN ${declared_fields} AS known ON fields.topic = known.topic AND field_name = column_name
GROUP BY ALL
