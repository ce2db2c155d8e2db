SELECT *,
       round_even(new_paying_users / nullif(paying_users, 0) * 100 * 100, 0) / 100
           AS new_paying_users_rate
FROM (
    SELECT day, count(DISTINCT user_id) FILTER (is_trial = 1) AS new_paying_users,
           count(DISTINCT user_id) AS paying_users
    FROM ($window_payments) GROUP BY day HAVING bool_or(is_trial = 1)
)
