WITH trials AS (
    SELECT *, payment_date::DATE AS trial_day
    FROM payments
    WHERE is_trial = 1
      AND trial_day >= (DATE '$as_of' - INTERVAL 2 MONTH)::DATE - 1
      AND trial_day < (DATE '$as_of' - INTERVAL 1 MONTH)::DATE - 1
), trial_days AS (
    SELECT trial_day, count(user_payment_id) AS trial_count FROM trials GROUP BY ALL
), paid_days AS (
    SELECT day AS paid_day, count(user_payment_id) AS charge_count
    FROM ($window_payments)
    WHERE is_trial = 0 AND user_id IN (SELECT user_id FROM trials)
    GROUP BY ALL
)
SELECT trial_day, paid_day,
       round_even(charge_count / nullif(trial_count, 0) * 100, 0) / 100 AS conversion
FROM trial_days JOIN paid_days ON day(trial_day) = day(paid_day)
