-- The month of each user's first dated sign-up.
SELECT user_id, date_trunc('month', min(created_at))::DATE AS cohort
FROM users WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id
