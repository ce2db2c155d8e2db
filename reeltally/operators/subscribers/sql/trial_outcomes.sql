-- Each user's first trial and the charges from that day on.
SELECT t.user_id, trial_day, min(payment_date)::DATE AS first_charge_day,
       count(DISTINCT date_trunc('month', payment_date)) AS charged_months
FROM (
    SELECT user_id, min(payment_date)::DATE AS trial_day
    FROM payments WHERE is_trial = 1 AND user_id IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY user_id
) t
LEFT JOIN payments c ON c.user_id = t.user_id AND is_trial = 0 AND payment_date::DATE >= trial_day
GROUP BY 1, 2
