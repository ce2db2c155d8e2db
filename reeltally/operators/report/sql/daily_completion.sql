SELECT day, avg(minutes / nullif(duration, 0)) AS avg_completion
FROM ($window_playbacks) JOIN ($title_durations) USING (title_id) GROUP BY day
