WITH trials AS (
    SELECT partner_id, date_trunc('month', payment_date)::DATE AS month,
           CASE WHEN (user_id IN (SELECT user_id FROM users)) IS NOT TRUE THEN 'untraced'
                WHEN row_number() OVER in_order = 1 THEN 'first'
                ELSE 'repeat' END AS kind
    FROM payments WHERE is_trial = 1 AND payment_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY payment_date, partner_id NULLS LAST)
), prices AS (
    SELECT partner_id, sum(commission) AS cost
    FROM commissions WHERE isfinite(commission) GROUP BY partner_id
)
SELECT partner_id, month, count(*) AS trial_rows,
       count(*) FILTER (kind = 'first') AS first_trials,
       count(*) FILTER (kind = 'repeat') AS repeat_trials,
       count(*) FILTER (kind = 'untraced') AS untraced_trials,
       coalesce(sum(cost), 0) AS spend,
       coalesce(sum(cost) FILTER (kind <> 'first'), 0) AS questionable_spend
FROM trials LEFT JOIN prices USING (partner_id)
WHERE partner_id IS NOT NULL GROUP BY partner_id, month
