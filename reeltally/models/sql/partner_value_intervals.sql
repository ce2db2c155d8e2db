WITH acquired AS (
    SELECT user_id, partner_id, date_trunc('month', payment_date) AS first_month FROM payments
    WHERE is_trial = 1 AND user_id IS NOT NULL AND payment_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY payment_date, partner_id NULLS LAST
    ) = 1
), paid AS (
    SELECT DISTINCT user_id, date_trunc('month', payment_date) AS month FROM payments
    WHERE is_trial = 0
), followed AS (
    SELECT partner_id, count(month) * $price AS revenue
    FROM acquired LEFT JOIN paid ON paid.user_id = acquired.user_id
        AND date_diff('month', first_month, month) BETWEEN 1 AND $horizon
    WHERE date_diff('month', first_month, DATE '$as_of') > $horizon
    GROUP BY acquired.user_id, partner_id
), partners AS (
    SELECT partner_id, count(*) AS n, avg(revenue) AS mean, var_pop(revenue) AS variance
    FROM followed GROUP BY partner_id
), pooled AS (
    SELECT sum(n * variance) / nullif(sum(n - 1), 0) AS noise, sum(n * mean) / sum(n) AS overall
    FROM partners
), variances AS (
    SELECT noise, greatest(0, (sum(n * (mean - overall) ** 2) - (count(*) - 1) * noise)
                              / nullif(sum(n) - sum(n * n) / sum(n), 0)) AS spread
    FROM partners, pooled GROUP BY noise
), weighted AS (
    SELECT *, 1 / nullif(spread + noise / n, 0) AS weight, spread * weight AS own
    FROM partners, variances
), estimated AS (
    SELECT partner_id, n AS acquired_users, mean AS observed_ltr, own AS credibility,
           own * mean + (1 - own) * sum(weight * mean) OVER () / sum(weight) OVER () AS ltr,
           sqrt(own * noise / n + (1 - own) ** 2 / sum(weight) OVER ()) AS std_error
    FROM weighted
), cost AS (
    SELECT partner_id, avg(commission) AS cac FROM commissions WHERE isfinite(commission) GROUP BY 1
)
SELECT *, ltr - cac AS ltv,
       ltv - 1.959963984540054 * std_error AS lower_bound,
       ltv + 1.959963984540054 * std_error AS upper_bound,
       CASE WHEN lower_bound > 0 THEN 'pays_off' WHEN upper_bound < 0 THEN 'loses'
            WHEN ltv IS NOT NULL THEN 'undecided' END AS verdict
FROM estimated LEFT JOIN cost USING (partner_id)
