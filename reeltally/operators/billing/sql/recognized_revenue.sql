WITH charges AS (
    SELECT * FROM ($covered_days) WHERE is_trial = 0 AND user_payment_id IS NOT NULL
), earned AS (
    SELECT date_trunc('month', day)::DATE AS month, sum($price / days) AS recognized
    FROM charges GROUP BY 1
), billed AS (
    SELECT date_trunc('month', payment_date)::DATE AS month,
           count(*) FILTER (day = payment_date::DATE) * $price AS cash_in,
           sum($price / days) FILTER (month(day) <> month(payment_date)) AS deferred
    FROM charges GROUP BY 1
)
SELECT month, coalesce(cash_in, 0) AS cash_in, recognized, coalesce(deferred, 0) AS deferred
FROM earned LEFT JOIN billed USING (month)
