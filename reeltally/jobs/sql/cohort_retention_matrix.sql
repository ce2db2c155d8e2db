SELECT cohort, coalesce(month_columns, []) AS month_columns, coalesce(retentions, []) AS retentions
FROM ($cohort_sizes) LEFT JOIN (
    SELECT cohort,
           list(strftime(payment_month, '%Y-%m_ret') ORDER BY payment_month) AS month_columns,
           list(retention ORDER BY payment_month) AS retentions
    FROM ($cohort_retention) GROUP BY cohort
) USING (cohort)
