WITH plays AS ($dated_playbacks), names AS (
    SELECT title_id, min(title_name) AS title_name
    FROM titles WHERE title_id IS NOT NULL GROUP BY title_id
), audience AS (
    SELECT title_id, count(*) AS views, count(DISTINCT user_id) AS viewers, sum(minutes) AS minutes
    FROM plays GROUP BY title_id
), watched AS (
    SELECT title_id, avg(minutes / nullif(duration, 0)) AS avg_completion
    FROM plays JOIN ($title_durations) USING (title_id) GROUP BY title_id
)
SELECT title_id, title_name, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers,
       coalesce(minutes, 0) AS minutes, avg_completion
FROM names LEFT JOIN audience USING (title_id) LEFT JOIN watched USING (title_id)
