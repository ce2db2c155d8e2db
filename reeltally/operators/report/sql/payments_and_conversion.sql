SELECT day, payment_count, trial_day, conversion
FROM ($daily_payments) LEFT JOIN ($daily_conversion) ON day = paid_day
QUALIFY row_number() OVER (PARTITION BY day ORDER BY trial_day DESC) = 1
