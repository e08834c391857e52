WITH fields AS (
    SELECT topic, partition_id, msg_offset, column_name,
        doc ->> column_name AS written,
        json_type(doc, column_name) AS written_type,
        CASE column_type
            WHEN 'BIGINT' THEN written_type LIKE '%BIGINT' AND try_cast(written AS BIGINT) NOTNULL
            WHEN 'DOUBLE' THEN written_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'BOOLEAN' THEN written_type = 'BOOLEAN'
        END AS fits,
        CASE
            WHEN regexp_full_match(written, '-?(0|[1-9]\d*)') THEN try_cast(written AS BIGINT)
            WHEN column_name IN ('ts', 'registration') AND regexp_full_match(
                written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,3})?(Z|[+-]\d\d:\d\d)'
            ) THEN epoch_ms(try_cast(written AS TIMESTAMPTZ))
        END AS whole,
        CASE column_type
            WHEN 'BIGINT' THEN whole IS NOT NULL
            WHEN 'DOUBLE' THEN regexp_full_match(written, '-?(0|[1-9]\d*)(\.\d+)?')
            WHEN 'BOOLEAN' THEN written IN ('true', 'false')
        END AS readable
    FROM ${messages} JOIN ${declared_fields} USING (topic)
    WHERE column_type <> 'VARCHAR' AND written IS NOT NULL
)
SELECT topic, partition_id, msg_offset,
    string_agg(column_name, ',' ORDER BY column_name) FILTER (NOT fits) AS repaired_fields,
    max(whole) FILTER (column_name = 'ts') AS ts,
    max(whole) FILTER (column_name = 'userId') AS userId
FROM fields
GROUP BY ALL
HAVING NOT bool_and(fits) AND bool_and(fits OR readable)
