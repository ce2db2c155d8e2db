-- The longest positive finite duration of each title.
SELECT title_id, max(duration) AS duration
FROM titles WHERE duration > 0 AND isfinite(duration) AND title_id IS NOT NULL GROUP BY title_id
