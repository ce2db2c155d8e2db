SELECT coalesce(month, 'ALL') AS month, coalesce(genre, 'ALL') AS genre,
       coalesce(device_kind, 'ALL') AS device_kind, views, viewers, avg_session_time
FROM (
    SELECT month, genre, device_kind, count(*) AS views, count(DISTINCT user_id) AS viewers,
           avg(minutes) AS avg_session_time
    FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM ($labelled_playbacks))
    GROUP BY CUBE (month, genre, device_kind)
)
WHERE views > 0
