WITH paid_months AS (
    SELECT user_id, month, row_number() OVER per_user AS position, min(month) OVER per_user AS start
    FROM ($subscribed_months) WHERE paid AND month < date_trunc('month', DATE '$as_of')
    WINDOW per_user AS (PARTITION BY user_id ORDER BY month)
), runs AS (
    SELECT count(*) AS length, date_diff('month', max(month), DATE '$as_of') = 1 AS is_open
    FROM paid_months WHERE date_diff('month', start, month) = position - 1 GROUP BY user_id
), tenures AS (
    SELECT tenure::INTEGER AS tenure,
           count(*) FILTER (length > tenure OR NOT is_open) AS at_risk,
           count(*) FILTER (length = tenure AND NOT is_open) AS churned,
           count(*) FILTER (length = tenure AND is_open) AS still_open,
           coalesce(churned / nullif(at_risk, 0), 0) AS hazard
    FROM (SELECT *, unnest(range(1, length + 1)) AS tenure FROM runs) GROUP BY tenure
)
SELECT *, product(1 - hazard) OVER (ORDER BY tenure) AS survival FROM tenures
