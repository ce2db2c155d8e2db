SELECT day, count(*) AS views, count(DISTINCT user_id) AS viewers,
       round_even(views / nullif(viewers, 0) * 100, 0) / 100 AS avg_views_per_user
FROM ($window_playbacks) GROUP BY day
