SELECT user_payment_id, user_id, payment_date, is_trial, partner_id, recorded_at
FROM payments
WHERE user_payment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_payment_id
    ORDER BY recorded_at DESC NULLS LAST, payment_date DESC NULLS LAST, is_trial DESC NULLS LAST,
             partner_id DESC NULLS LAST, user_id DESC NULLS LAST
) = 1
