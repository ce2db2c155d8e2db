WITH rates AS (
    SELECT * FROM commissions WHERE isfinite(commission) AND partner_id IS NOT NULL
), trials AS (
    SELECT payment_date::DATE AS day, partner_id,
           coalesce(partner_id IN (SELECT partner_id FROM rates), FALSE) AS is_priced
    FROM payments WHERE is_trial = 1 AND payment_date IS NOT NULL
), priced AS (
    SELECT day, sum(commission) AS total, avg(commission) AS mean
    FROM trials JOIN rates USING (partner_id) GROUP BY day
)
SELECT day, count(*) AS trial_rows, count(*) FILTER (NOT is_priced) AS unpriced_trials,
       coalesce(total, 0) AS spend, round_even(mean * 100, 0) / 100 AS cac
FROM trials LEFT JOIN priced USING (day) GROUP BY day, total, mean
