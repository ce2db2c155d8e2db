SELECT day, avg(minutes) AS avg_session_time FROM ($window_playbacks) GROUP BY day
