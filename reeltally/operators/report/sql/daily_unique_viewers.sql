SELECT day, count(DISTINCT user_id) AS unique_viewers
FROM ($window_playbacks) WHERE title_id IN (SELECT title_id FROM titles) GROUP BY day
