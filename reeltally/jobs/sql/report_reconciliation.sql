WITH points AS (
    $trend_chart_data
), charted AS (
    SELECT CASE series WHEN 'trial_count' THEN 'trials' WHEN 'payment_count' THEN 'payments'
                       WHEN 'avg_session_time' THEN 'session_minutes'
                       WHEN 'avg_completion' THEN 'completion'
                       WHEN 'avg_views_per_user' THEN 'views_per_user'
                       WHEN 'new_paying_users_rate' THEN 'new_payer_share'
                       ELSE series END AS metric, day, value
    FROM points
    UNION ALL
    SELECT 'ltr', day, cac.value + ltv.value
    FROM points cac JOIN points ltv USING (day)
    WHERE cac.series = 'cac' AND ltv.series = 'ltv'
)
SELECT metric, day, headline_value, round_even(value * 100, 0) / 100 AS chart_value,
       CASE WHEN chart_value IS NULL THEN 'no_point'
            WHEN chart_value = headline_value THEN 'agrees' ELSE 'differs' END AS status
FROM (SELECT series AS metric, day, value AS headline_value FROM ($kpi_points))
LEFT JOIN charted USING (metric, day)
