WITH booked AS (
    SELECT *, date_trunc('month', coalesce(recorded_at, payment_date))::DATE AS booked_in
    FROM payments
    WHERE user_payment_id IS NOT NULL
), closes AS (
    SELECT DISTINCT booked_in AS close_month FROM booked
), standing AS (
    SELECT close_month, sign, is_trial, date_trunc('month', payment_date)::DATE AS payment_month
    FROM closes, (VALUES (1), (-1)) signs(sign), booked
    WHERE booked_in < close_month OR (booked_in = close_month AND sign = 1)
    QUALIFY row_number() OVER (
        PARTITION BY close_month, sign, user_payment_id
        ORDER BY recorded_at DESC NULLS LAST, payment_date DESC NULLS LAST, is_trial DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT close_month, payment_month,
           sum(if(is_trial = 1, sign, 0))::BIGINT AS trial_change,
           sum(if(is_trial = 0, sign, 0))::BIGINT AS charge_change
    FROM standing
    WHERE payment_month IS NOT NULL
    GROUP BY close_month, payment_month
)
SELECT *, charge_change * $price AS cash_change,
       (sum(charge_change) OVER (PARTITION BY payment_month ORDER BY close_month))::BIGINT * $price
           AS cash_to_date,
       payment_month < close_month AS is_adjustment
FROM changes
WHERE trial_change != 0 OR charge_change != 0
