WITH cells AS ($active_cells), grid AS (
    SELECT cohort, unnest((SELECT list(DISTINCT payment_month) FROM cells)) AS payment_month
    FROM (SELECT DISTINCT cohort FROM cells)
)
SELECT cohort, payment_month, coalesce(active_users, 0) AS active_users
FROM grid LEFT JOIN cells USING (cohort, payment_month)
