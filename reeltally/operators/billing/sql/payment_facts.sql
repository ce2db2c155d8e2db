SELECT user_payment_id, user_id, is_trial, payment_date::DATE AS payment_day,
       date_trunc('month', payment_date)::DATE AS payment_month,
       date_trunc('month', created_at)::DATE AS cohort,
       first_payment_day, coalesce(payment_day = first_payment_day, FALSE) AS on_first_day
FROM payments JOIN users USING (user_id) JOIN ($first_payments) USING (user_id)
