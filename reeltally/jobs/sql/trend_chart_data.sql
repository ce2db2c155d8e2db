SELECT 'trials' AS chart, 'trial_count' AS series, day, trial_count::DOUBLE AS value
FROM ($daily_trials)
UNION ALL SELECT 'cash_in', 'cash_in', day, cash_in FROM ($daily_cash_in)
UNION ALL SELECT 'unique_viewers', 'unique_viewers', day, unique_viewers
FROM ($daily_unique_viewers)
UNION ALL SELECT 'payments_and_conversion', 'payment_count', day, payment_count
FROM ($daily_payments)
UNION ALL SELECT 'payments_and_conversion', 'conversion', paid_day, conversion
FROM ($daily_conversion)
QUALIFY row_number() OVER (PARTITION BY paid_day ORDER BY trial_day DESC) = 1
UNION ALL SELECT 'session_and_completion', 'avg_session_time', day, avg_session_time
FROM ($daily_session_minutes)
UNION ALL SELECT 'session_and_completion', 'avg_completion', day, avg_completion
FROM ($daily_completion)
UNION ALL SELECT 'views_per_user', 'avg_views_per_user', day, avg_views_per_user
FROM ($daily_views_per_user)
UNION ALL SELECT 'new_payer_share', 'new_paying_users_rate', day, new_paying_users_rate
FROM ($daily_new_payer_share)
UNION ALL SELECT 'unit_economics', * FROM ($kpi_points) WHERE series IN ('cac', 'ltv')
