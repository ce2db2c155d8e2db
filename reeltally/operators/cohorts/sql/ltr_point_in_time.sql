WITH months AS (
    SELECT DISTINCT payment_month AS month FROM ($active_cells)
), sign_ups AS (
    SELECT month, user_id, date_trunc('month', created_at) AS cohort
    FROM months JOIN users ON date_trunc('month', created_at) <= month
), cohorts AS (
    SELECT month, cohort, count(*) AS cohort_size,
           row_number() OVER (PARTITION BY month ORDER BY cohort) AS cohort_rank
    FROM sign_ups GROUP BY month, cohort
), cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY payment_month) AS month_rank
    FROM (
        SELECT month, cohort, date_trunc('month', payment_date) AS payment_month,
               count(DISTINCT user_id) AS active
        FROM sign_ups JOIN payments USING (user_id)
        WHERE payment_month <= month GROUP BY ALL
    )
), lifetimes AS (
    SELECT month, cohort,
           sum(if(month_rank - cohort_rank BETWEEN 1 AND $horizon, active / cohort_size, 0))
               AS lifetime
    FROM cohorts LEFT JOIN cells USING (month, cohort) GROUP BY month, cohort
)
SELECT month, count(cohort)::INTEGER AS cohorts, avg(lifetime) AS mean_lifetime,
       mean_lifetime * $price AS ltr
FROM months LEFT JOIN lifetimes USING (month) GROUP BY month
