-- The distinct durations of each title, NaN taken as null.
SELECT DISTINCT title_id, if(isnan(duration), NULL, duration) AS duration
FROM titles
WHERE title_id IS NOT NULL
