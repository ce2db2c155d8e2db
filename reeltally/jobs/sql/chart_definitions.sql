WITH defined(chart, series, ordinal, title) AS (VALUES
    ('trials', 'trial_count', 1, 'Количество триалов'),
    ('payments_and_conversion', 'payment_count', 2, 'Количество оплат и конверсия'),
    ('payments_and_conversion', 'conversion', 2, 'Количество оплат и конверсия'),
    ('cash_in', 'cash_in', 3, 'Cash-in'),
    ('unit_economics', 'cac', 4, 'LTR = LTV + CAC'),
    ('unit_economics', 'ltv', 4, 'LTR = LTV + CAC'),
    ('session_and_completion', 'avg_session_time', 5, 'Среднее время сессии и досматриваемость'),
    ('session_and_completion', 'avg_completion', 5, 'Среднее время сессии и досматриваемость'),
    ('unique_viewers', 'unique_viewers', 6, 'Уникальные посетители'),
    ('views_per_user', 'avg_views_per_user', 7, 'Среднее число просмотров на пользователя'),
    ('new_payer_share', 'new_paying_users_rate', 8, 'Доля новых платящих пользователей')
)
SELECT chart, series, ordinal, title,
       CASE WHEN series IN ('conversion', 'avg_completion') THEN 'bar'
            WHEN chart = 'unit_economics' THEN 'stacked_bar' ELSE 'line' END AS mark,
       if(series IN ('conversion', 'avg_completion'), 'right', 'left') AS axis,
       if(series = 'ltv', 'cac', NULL) AS stacked_on,
       count(day) AS points, min(value) AS min_value, max(value) AS max_value
FROM defined LEFT JOIN ($trend_chart_data) USING (chart, series)
GROUP BY chart, series, ordinal, title
