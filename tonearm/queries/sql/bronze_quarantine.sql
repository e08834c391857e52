WITH judged AS (
    SELECT topic, partition_id, msg_offset, value, text, doc,
        bool_or(json_type(doc, column_name) <> 'NULL' AND CASE column_type
            WHEN 'BIGINT' THEN json_type(doc, column_name) NOT LIKE '%BIGINT'
                OR try_cast(doc ->> column_name AS BIGINT) IS NULL
            WHEN 'DOUBLE' THEN json_type(doc, column_name) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'BOOLEAN' THEN json_type(doc, column_name) <> 'BOOLEAN'
        END) AS mistyped
    FROM ${messages} JOIN ${declared_fields} USING (topic)
    GROUP BY ALL
)
SELECT topic, partition_id, msg_offset,
    CASE
        WHEN value IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN mistyped THEN 'wrong_type'
    END AS reason,
    coalesce(octet_length(value), 0) AS payload_bytes
FROM judged
WHERE reason IS NOT NULL
