WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week
    FROM ($dated_playbacks) WHERE user_id IS NOT NULL
), members AS (
    SELECT user_id, min(week) AS first_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY user_id
)
SELECT first_week, ((week - first_week) // 7)::INTEGER AS week_number, cohort_size,
       count(*) AS viewers, viewers / cohort_size AS retention
FROM weeks JOIN members USING (user_id) GROUP BY 1, 2, 3
