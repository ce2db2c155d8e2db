-- Each dated trial and charge, once for every day that it covers.
SELECT *, payment_date::DATE + unnest(range(days))::INTEGER AS day
FROM (
    SELECT *, (payment_date + INTERVAL 1 MONTH)::DATE - payment_date::DATE AS days
    FROM payments WHERE is_trial IN (0, 1) AND payment_date IS NOT NULL
)
