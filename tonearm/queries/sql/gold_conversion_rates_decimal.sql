SELECT userId, free_count, paid_count,
    (((digits + 5) // 10)::DECIMAL(20, 0) * 0.0000000000000001)::DECIMAL(38, 16) AS conversion_rate
FROM (
    SELECT *,
        paid_count::HUGEINT * 100000000000000000 // nullif(free_count + paid_count, 0) AS digits
    FROM ${gold_conversion_rates}
)
