SELECT cohort, payment_month, active_users, active_users / cohort_size AS retention
FROM ($active_cells) JOIN ($cohort_sizes) USING (cohort)
