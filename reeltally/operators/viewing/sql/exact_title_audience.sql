-- The exact counts that the estimated title audiences are held to.
SELECT title_id, period, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM (SELECT *, unnest([strftime(day, '%Y-%m'), 'ALL']) AS period FROM ($dated_playbacks))
WHERE user_id IS NOT NULL AND title_id IS NOT NULL
GROUP BY title_id, period
