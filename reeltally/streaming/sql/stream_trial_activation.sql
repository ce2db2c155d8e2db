WITH trials AS (
    SELECT DISTINCT user_id, payment_date AS trial_start
    FROM payments WHERE is_trial = 1 AND user_id IS NOT NULL AND payment_date IS NOT NULL
)
SELECT trials.user_id, trial_start, min(play_start) AS first_play_start,
       date_diff('microsecond', trial_start, min(play_start)) / 6e7 AS minutes_to_play
FROM trials LEFT JOIN activity
    ON activity.user_id = trials.user_id
    AND play_start >= trial_start AND play_start < trial_start + INTERVAL 1 MONTH
GROUP BY trials.user_id, trial_start
