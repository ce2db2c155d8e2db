WITH billed AS (
    SELECT *, date_trunc('month', payment_date)::DATE AS payment_month
    FROM payments JOIN ($first_cohorts) USING (user_id)
    WHERE is_trial IN (0, 1) AND payment_date IS NOT NULL
), revenue AS (
    SELECT cohort, payment_month, count(user_payment_id) FILTER (is_trial = 0) * $price AS cash_in
    FROM billed GROUP BY 1, 2
), cost AS (
    SELECT cohort, payment_month, sum(commission) AS paid_out
    FROM billed JOIN commissions USING (partner_id)
    WHERE is_trial = 1 AND isfinite(commission) GROUP BY 1, 2
)
SELECT cohort, payment_month, cash_in, coalesce(paid_out, 0) AS spend,
       sum(cash_in - spend) OVER (PARTITION BY cohort ORDER BY payment_month) AS cumulative_margin,
       cumulative_margin >= 0 AS paid_back
FROM revenue LEFT JOIN cost USING (cohort, payment_month)
