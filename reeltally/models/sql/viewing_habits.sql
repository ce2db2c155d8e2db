-- The habits by which viewers are segmented.
SELECT user_id, count(*) AS views, avg(minutes) AS avg_minutes,
       avg((isodow(day) >= 6)::INTEGER) AS weekend_share
FROM ($dated_playbacks) WHERE user_id IS NOT NULL AND minutes > 0 GROUP BY user_id
