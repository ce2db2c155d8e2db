WITH active AS ($cohort_active_users), all_cohorts AS (
    SELECT *, unnest((SELECT list(DISTINCT payment_month) FROM active)) AS payment_month
    FROM ($cohort_sizes)
)
SELECT cohort, payment_month, active_users / cohort_size AS retention
FROM all_cohorts LEFT JOIN active USING (cohort, payment_month)
