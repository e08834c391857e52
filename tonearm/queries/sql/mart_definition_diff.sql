WITH job AS ${gold_layer_job},
changed (mart, group_key, measure, measure_value) AS (
    SELECT 'conversion_rates', userId::VARCHAR,
        unnest(['free_count', 'paid_count', 'conversion_rate']),
        unnest([free_count::DOUBLE, paid_count::DOUBLE, conversion_rate::DOUBLE])
    FROM ${gold_conversion_rates_decimal}
    UNION ALL
    SELECT 'daily_user_listen_counts', concat_ws('|', userId, year, month, day),
        'listen_count', listen_count
    FROM ${gold_daily_listens_distinct_time}
    UNION ALL
    SELECT 'free_vs_paid_users_comparison', level, 'user_count', user_count
    FROM ${gold_free_vs_paid_distinct_dim}
    UNION ALL
    SELECT 'new_user_week1_behavior', userId::VARCHAR, 'new_user_behavior', new_user_behavior
    FROM ${gold_new_user_week1_distinct_dim}
),
model AS (FROM changed UNION ALL FROM job WHERE mart NOT IN (SELECT mart FROM changed))
SELECT
    coalesce(job.mart, model.mart) AS mart,
    coalesce(job.measure, model.measure) AS measure,
    count(job.mart) AS job_rows,
    count(model.mart) AS model_rows,
    count(*) - count(*) FILTER (
        job.mart = model.mart AND (
            job.measure_value IS NOT DISTINCT FROM model.measure_value
            OR abs(job.measure_value - model.measure_value) < 1e-9 * abs(job.measure_value)
        )
    ) AS differing_rows,
    sum(job.measure_value) AS job_total,
    sum(model.measure_value) AS model_total
FROM job FULL JOIN model
    ON job.mart = model.mart AND job.measure = model.measure
    AND job.group_key IS NOT DISTINCT FROM model.group_key
GROUP BY 1, 2
