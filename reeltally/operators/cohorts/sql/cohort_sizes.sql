SELECT date_trunc('month', created_at)::DATE AS cohort, count(*) AS cohort_size
FROM users WHERE created_at IS NOT NULL GROUP BY ALL
