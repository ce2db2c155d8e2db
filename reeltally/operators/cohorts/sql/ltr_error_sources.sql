WITH averaged AS (
    SELECT * FROM ($cohort_lifetime) JOIN ($cohort_sizes) USING (cohort)
    WHERE cohort_rank <= $cohorts
), months AS (
    SELECT payment_month, row_number() OVER (ORDER BY payment_month) AS month_rank
    FROM (SELECT DISTINCT payment_month FROM ($active_cells))
), paid AS (
    SELECT DISTINCT user_id, month_rank
    FROM payments JOIN months ON payment_month = date_trunc('month', payment_date)
), sign_ups AS (
    SELECT user_id, if(user_id IS NULL, row_number() OVER (), 0) AS unnamed,
           date_trunc('month', created_at)::DATE AS cohort
    FROM users
), members AS (
    SELECT *, count(*) AS own_sign_ups FROM sign_ups JOIN averaged USING (cohort) GROUP BY ALL
), pulls AS (
    SELECT *, ((
        SELECT count(*) FROM paid
        WHERE paid.user_id = members.user_id AND month_rank - cohort_rank BETWEEN 1 AND $horizon
    ) - lifetime * own_sign_ups) / cohort_size AS pull
    FROM members
), accounts AS (
    SELECT *, sum(pull) OVER (PARTITION BY user_id, unnamed) AS whole_pull FROM pulls
), errors AS (
    SELECT cohort, sqrt(sum(pull * pull)) AS std_error,
           sum(pull * whole_pull) / nullif(sum(sum(pull * whole_pull)) OVER (), 0) AS variance_share
    FROM accounts GROUP BY cohort
), other_pulls AS (
    SELECT averaged.cohort, sum(pull) AS pull
    FROM averaged JOIN pulls ON pulls.cohort != averaged.cohort
    GROUP BY averaged.cohort, user_id, unnamed
)
SELECT cohort, cohort_rank, cohort_size, lifetime, std_error, variance_share,
       (SELECT avg(lifetime) FROM averaged WHERE cohort != own.cohort) * $price AS ltr_without,
       (SELECT sqrt(sum(pull * pull)) FROM other_pulls WHERE cohort = own.cohort) * $price
           / (count(*) OVER () - 1) AS error_without
FROM averaged AS own JOIN errors USING (cohort)
