WITH RECURSIVE subscribed AS (
    SELECT user_id, date_diff('month', month, DATE '$as_of') AS months_ago, paid
    FROM ($subscribed_months) WHERE months_ago >= 1
), states AS (
    SELECT user_id, months_ago,
           CASE WHEN paid THEN 'paid' WHEN NOT paid THEN 'trial' ELSE 'idle' END AS state
    FROM (
        SELECT user_id, unnest(range(1, max(months_ago) + 1)) AS months_ago
        FROM subscribed GROUP BY user_id
    )
    LEFT JOIN subscribed USING (user_id, months_ago)
), shares AS (
    SELECT a.state, b.state AS next_state,
           count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS share
    FROM states a JOIN states b ON b.user_id = a.user_id AND b.months_ago = a.months_ago - 1
    GROUP BY 1, 2
), chain (ahead, state, expected) AS (
    SELECT 0, state, sum(users)::DOUBLE
    FROM (SELECT state, 1 AS users FROM states WHERE months_ago = 1 UNION ALL SELECT 'idle', 0)
    GROUP BY state
    UNION ALL
    SELECT ahead + 1, coalesce(next_state, state), sum(expected * coalesce(share, 1))
    FROM chain LEFT JOIN shares USING (state) WHERE ahead < 12 GROUP BY 1, 2
)
SELECT (date_trunc('month', DATE '$as_of') + to_months(ahead - 1))::DATE AS month,
       sum(if(state = 'trial', expected, 0)) AS trial_users,
       sum(if(state = 'paid', expected, 0)) AS paid_users,
       sum(if(state = 'idle', expected, 0)) AS idle_users,
       paid_users * $price AS cash_in
FROM chain WHERE ahead > 0 GROUP BY ahead
