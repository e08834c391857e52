SELECT
    userId,
    count(*) FILTER (level = 'free') AS free_count,
    count(*) FILTER (level = 'paid') AS paid_count,
    paid_count / nullif(free_count + paid_count, 0) AS conversion_rate
FROM ${logins}
GROUP BY userId
