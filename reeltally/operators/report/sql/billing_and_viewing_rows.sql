-- Dated payments and playbacks in one list.
SELECT payment_date::DATE AS day, user_id AS payer, user_payment_id, is_trial
FROM payments WHERE payment_date IS NOT NULL
UNION ALL BY NAME
SELECT day, user_id AS viewer, play_start, minutes FROM ($dated_playbacks)
