-- The dated rows behind the three daily counts.
SELECT if(is_trial = 1, 'trials', 'payments') AS metric, payment_date::DATE AS day, recorded_at
FROM payments
WHERE is_trial IN (0, 1) AND user_payment_id IS NOT NULL AND payment_date IS NOT NULL
UNION ALL
SELECT 'views', day, recorded_at FROM ($dated_playbacks)
