WITH dated AS (
    SELECT * FROM payments WHERE user_id IS NOT NULL AND payment_date IS NOT NULL
), acquired AS (
    SELECT user_id, partner_id FROM dated WHERE is_trial = 1
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY payment_date, partner_id NULLS LAST
    ) = 1
), charged AS (
    SELECT user_id, count(*) AS charges
    FROM dated WHERE is_trial = 0 AND user_payment_id IS NOT NULL GROUP BY user_id
), cost AS (
    SELECT partner_id, avg(commission) AS cac FROM commissions WHERE isfinite(commission) GROUP BY 1
)
SELECT partner_id, count(*) AS acquired_users, count(charges) AS converted_users,
       (coalesce(sum(charges), 0) * $price)::BIGINT AS cash_in,
       cash_in / acquired_users AS ltr, cac, ltr - cac AS ltv
FROM acquired LEFT JOIN charged USING (user_id) LEFT JOIN cost USING (partner_id)
GROUP BY partner_id, cac
