WITH subscribed AS (
    SELECT user_id, date_diff('month', month, DATE '$as_of') AS months_ago, TRUE AS is_subscribed
    FROM ($subscribed_months) WHERE months_ago >= 1
), every_month AS (
    SELECT is_subscribed, min(if(is_subscribed, months_ago, NULL)) OVER (
        PARTITION BY user_id ORDER BY months_ago DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - months_ago - 1 AS months_away
    FROM (
        SELECT user_id, unnest(range(1, max(months_ago) + 1)) AS months_ago
        FROM subscribed GROUP BY user_id
    )
    LEFT JOIN subscribed USING (user_id, months_ago)
), rates AS (
    SELECT months_away::INTEGER AS months_away, count(*) AS lapses,
           count(is_subscribed) AS returned, returned / lapses AS return_rate
    FROM every_month WHERE months_away > 0 GROUP BY months_away
)
SELECT *, 1 - product(1 - return_rate) OVER (ORDER BY months_away) AS returned_share FROM rates
