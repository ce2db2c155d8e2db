-- The payers that churn prediction scores, whether they churned, and the rule it must rival:
-- the fewer playbacks, the likelier to leave.
WITH viewing AS (
    SELECT user_id, count(*) AS views
    FROM activity WHERE date_diff('month', play_start::DATE, DATE '$as_of') = 2 GROUP BY user_id
), paying AS (
    SELECT user_id, date_diff('month', month, DATE '$as_of') AS months_ago
    FROM ($subscribed_months) WHERE paid
)
SELECT user_id, NOT bool_or(months_ago = 1) AS churned, -coalesce(any_value(views), 0) AS rule
FROM paying LEFT JOIN viewing USING (user_id)
GROUP BY user_id HAVING bool_or(months_ago = 2)
