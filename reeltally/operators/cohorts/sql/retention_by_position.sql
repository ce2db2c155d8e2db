-- Each cohort's retention by how many positions a payment month lies after the cohort's own.
SELECT cohort, cohort_rank, month_rank - cohort_rank AS step,
       active_users / cohort_size AS retention
FROM (SELECT *, (row_number() OVER (ORDER BY cohort))::INTEGER AS cohort_rank FROM ($cohort_sizes))
LEFT JOIN (
    SELECT *, dense_rank() OVER (ORDER BY payment_month) AS month_rank FROM ($active_cells)
) USING (cohort)
