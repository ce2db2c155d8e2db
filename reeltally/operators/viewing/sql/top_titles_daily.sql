WITH ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY day ORDER BY viewers DESC, views DESC, title_id
    ))::INTEGER AS place
    FROM (
        SELECT day, title_id, count(DISTINCT user_id) AS viewers, count(*) AS views
        FROM ($dated_playbacks) WHERE title_id IN (SELECT title_id FROM titles) GROUP BY ALL
    )
)
SELECT today.day, today.place, today.title_id, today.viewers, today.views,
       before.place AS previous_place
FROM ranked today
LEFT JOIN ranked before ON before.title_id = today.title_id AND before.day = today.day - 1
WHERE today.place <= 10
