-- The payments rows of the report's window, with their day.
SELECT *, payment_date::DATE AS day
FROM payments
WHERE day BETWEEN (DATE '$as_of' - INTERVAL 1 MONTH)::DATE - 1 AND DATE '$as_of' - 1
