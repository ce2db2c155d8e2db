WITH clean AS (
    WITH users AS (
        SELECT DISTINCT * FROM users
    ), payments AS (
        SELECT * FROM ($payments_merge)
        UNION SELECT * FROM payments WHERE user_payment_id IS NULL
    ), commissions AS (
        SELECT DISTINCT * FROM commissions WHERE commission >= 0
    ), activity AS (
        SELECT user_id, title_id, play_start, NULL::TIMESTAMP AS recorded_at,
               if(play_end <= play_start + INTERVAL 6 HOUR, play_end, NULL) AS play_end
        FROM (SELECT DISTINCT user_id, title_id, play_start, play_end FROM activity)
    )
    SELECT * FROM ($kpi_report)
)
SELECT metric, reported.current_value AS reported_value, reported.trend AS reported_trend,
       clean.current_value AS clean_value, clean.trend AS clean_trend,
       (reported_value - clean_value) / nullif(abs(clean_value), 0) AS distortion
FROM ($kpi_report) reported JOIN clean USING (metric)
