WITH gaps AS (
    SELECT *,
           date_diff('month', lag(month) OVER (PARTITION BY user_id ORDER BY month), month) - 1
               AS gap
    FROM ($subscribed_months)
), numbered AS (
    SELECT *,
           count(*) FILTER (gap IS DISTINCT FROM 0) OVER (PARTITION BY user_id ORDER BY month)
               AS spell
    FROM gaps
)
SELECT user_id, spell::INTEGER AS spell_number, min(month) AS first_month, max(month) AS last_month,
       (count(*) FILTER (paid))::INTEGER AS paid_months, bool_or(tried) AS had_trial,
       nullif(max(gap), 0)::INTEGER AS gap_months
FROM numbered GROUP BY user_id, spell
