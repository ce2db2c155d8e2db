-- Each viewer's totals on the report's two days, to be resampled for standard errors.
SELECT sum(if(is_current, coalesce(minutes, 0), 0)) AS current_minutes,
       count(minutes) FILTER (is_current) AS current_playbacks,
       sum(if(is_current, 0, coalesce(minutes, 0))) AS previous_minutes,
       count(minutes) FILTER (NOT is_current) AS previous_playbacks,
       bool_or(is_current)::INTEGER - bool_or(NOT is_current)::INTEGER AS viewers_gained
FROM (SELECT *, day = DATE '$as_of' - 1 AS is_current FROM ($window_playbacks))
WHERE user_id IS NOT NULL AND (is_current OR day = (DATE '$as_of' - INTERVAL 1 MONTH)::DATE - 1)
GROUP BY user_id ORDER BY user_id
