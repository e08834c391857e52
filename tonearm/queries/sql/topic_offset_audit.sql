SELECT
    topic,
    partition_id,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    coalesce(max(gap), 0) AS largest_gap,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, lead(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
        - msg_offset - 1 AS gap
    FROM ${messages}
)
GROUP BY ALL
