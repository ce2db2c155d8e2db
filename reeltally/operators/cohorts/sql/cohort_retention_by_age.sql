SELECT cohort, date_diff('month', cohort, payment_date::DATE)::INTEGER AS age, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (is_trial = 0) AS charged_users,
       active_users / cohort_size AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size FROM ($first_cohorts))
JOIN payments USING (user_id)
WHERE payment_date IS NOT NULL
GROUP BY 1, 2, 3
