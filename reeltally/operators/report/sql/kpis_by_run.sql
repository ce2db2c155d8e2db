-- The twelve KPIs for each row of runs(as_of, known_before), which the enclosing statement
-- provides. A run sees the payments and playbacks recorded before known_before, if that is set.
WITH periods AS (
    SELECT as_of, known_before, back,
           (as_of - to_months(back))::DATE - 1 AS day,
           (as_of - to_months(back + 1))::DATE - 1 AS trial_day
    FROM (SELECT *, unnest([0, 1]) AS back FROM runs)
), pay AS (
    SELECT as_of, payments.*, payment_date::DATE AS day
    FROM runs JOIN payments ON coalesce(recorded_at < known_before, TRUE)
), plays AS (
    SELECT as_of, user_id, title_id, play_start::DATE AS day,
           date_diff('microsecond', play_start, play_end) / 6e7 AS minutes
    FROM runs JOIN activity ON coalesce(recorded_at < known_before, TRUE)
    WHERE play_start > TIMESTAMP '$playback_cutoff'
), billing AS (
    SELECT as_of, day,
           count(user_payment_id) FILTER (is_trial = 1) AS trials,
           count(user_payment_id) FILTER (is_trial = 0) AS charges
    FROM pay GROUP BY ALL
), pairs AS (
    SELECT p.as_of, back, count(c.user_payment_id) AS pairs
    FROM periods p
    JOIN pay t ON t.as_of = p.as_of AND t.day = p.trial_day AND t.is_trial = 1
    JOIN pay c ON c.as_of = p.as_of AND c.day = p.day AND c.is_trial = 0 AND c.user_id = t.user_id
    GROUP BY ALL
), cost AS (
    SELECT as_of, day, round_even(avg(commission) * 100, 0) / 100 AS cac
    FROM pay JOIN commissions USING (partner_id)
    WHERE is_trial = 1 AND isfinite(commission) GROUP BY as_of, day
), cohorts AS (
    SELECT *, row_number() OVER (ORDER BY cohort) AS cohort_rank FROM ($cohort_sizes)
), cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY as_of ORDER BY month) AS month_rank
    FROM (
        SELECT as_of, date_trunc('month', created_at)::DATE AS cohort,
               date_trunc('month', payment_date) AS month, count(DISTINCT user_id) AS active
        FROM pay JOIN users USING (user_id)
        WHERE created_at IS NOT NULL AND payment_date IS NOT NULL GROUP BY ALL
    )
), lifetimes AS (
    SELECT as_of, back, sum(active / cohort_size) AS lifetime_sum
    FROM cells JOIN cohorts USING (cohort) JOIN periods USING (as_of)
    WHERE cohort_rank <= $cohorts - back AND month_rank - cohort_rank BETWEEN 1 AND $horizon
    GROUP BY ALL
), revenue AS (
    SELECT as_of, back,
           round_even(coalesce(lifetime_sum, 0) / ($cohorts - back) * $price * 100, 0) / 100 AS ltr
    FROM periods LEFT JOIN lifetimes USING (as_of, back)
    WHERE $cohorts - back BETWEEN 1 AND (SELECT count(*) FROM cohorts)
), viewing AS (
    SELECT as_of, day, avg(minutes) AS minutes, count(*) AS views,
           count(DISTINCT user_id) AS viewers
    FROM plays GROUP BY ALL
), watched AS (
    SELECT as_of, day, avg(minutes / duration) AS completion
    FROM plays JOIN (SELECT DISTINCT title_id, duration FROM titles) USING (title_id)
    WHERE duration <> 0 AND NOT isnan(duration) GROUP BY ALL
), payers AS (
    SELECT as_of, day,
           count(DISTINCT user_id) FILTER (day = first_day) / count(DISTINCT user_id) AS new_share
    FROM (
        SELECT *, min(day) OVER (PARTITION BY as_of, user_id) AS first_day
        FROM pay WHERE user_id IN (SELECT user_id FROM users)
    )
    GROUP BY as_of, day
), figures AS (
    SELECT as_of, back, [
        coalesce(trials, 0),
        coalesce(charges, 0),
        coalesce(pairs, 0) / nullif(due_trials, 0),
        coalesce(charges, 0) * $price,
        cac,
        ltr,
        ltr - cac,
        minutes,
        completion,
        coalesce(viewers, 0),
        views / nullif(viewers, 0),
        new_share * 100
    ]::DOUBLE[] AS kpis
    FROM periods
    LEFT JOIN billing USING (as_of, day)
    LEFT JOIN (SELECT as_of, day AS trial_day, trials AS due_trials FROM billing)
        USING (as_of, trial_day)
    LEFT JOIN pairs USING (as_of, back)
    LEFT JOIN cost USING (as_of, day)
    LEFT JOIN revenue USING (as_of, back)
    LEFT JOIN viewing USING (as_of, day)
    LEFT JOIN watched USING (as_of, day)
    LEFT JOIN payers USING (as_of, day)
), metrics (ordinal, metric, unit) AS (
    VALUES (1, 'trials', 'count'), (2, 'payments', 'count'), (3, 'conversion', 'ratio'),
           (4, 'cash_in', 'currency'), (5, 'cac', 'currency'), (6, 'ltr', 'currency'),
           (7, 'ltv', 'currency'), (8, 'session_minutes', 'minutes'), (9, 'completion', 'ratio'),
           (10, 'unique_viewers', 'count'), (11, 'views_per_user', 'count'),
           (12, 'new_payer_share', 'percent')
), compared AS (
    SELECT as_of, ordinal::INTEGER AS ordinal,
           max(round_even(value * 100, 0) / 100) FILTER (back = 0) AS current_value,
           max(round_even(value * 100, 0) / 100) FILTER (back = 1) AS previous_value
    FROM (SELECT as_of, back, unnest(range(1, 13)) AS ordinal, unnest(kpis) AS value FROM figures)
    GROUP BY ALL
)
SELECT as_of, as_of - 1 AS report_day, ordinal, metric, unit, current_value, previous_value,
       round_even(current_value / nullif(previous_value, 0) * 100 * 100, 0) / 100 AS mom_index,
       if(mom_index > 100 OR (previous_value = 0 AND current_value > 0), 'up', 'down') AS trend
FROM compared JOIN metrics USING (ordinal)
