WITH paying AS (
    SELECT month, lag(month) OVER per_user AS before, lead(month) OVER per_user AS after
    FROM ($subscribed_months) WHERE paid
    WINDOW per_user AS (PARTITION BY user_id ORDER BY month)
), moves AS (
    SELECT month, CASE WHEN before IS NULL THEN 'new'
                       WHEN before = month - INTERVAL 1 MONTH THEN 'retained'
                       ELSE 'returned' END AS move
    FROM paying
    UNION ALL
    SELECT (month + INTERVAL 1 MONTH)::DATE, 'churned'
    FROM paying
    WHERE after IS DISTINCT FROM month + INTERVAL 1 MONTH
      AND month < (SELECT max(month) FROM paying)
)
SELECT month, count(*) FILTER (move <> 'churned') AS paying_users,
       count(*) FILTER (move = 'new') AS new_users,
       count(*) FILTER (move = 'retained') AS retained_users,
       count(*) FILTER (move = 'returned') AS returned_users,
       count(*) FILTER (move = 'churned') AS churned_users,
       paying_users * $price AS recurring_revenue
FROM moves GROUP BY month
