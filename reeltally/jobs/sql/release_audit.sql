WITH released AS (
    SELECT after_run, series, day, value FROM ($report_releases)
    WHERE section != 'kpi' AND series IN ('trial_count', 'payment_count', 'unique_viewers')
), counts AS (
    SELECT series, day, coalesce(value, 0) AS value
    FROM (
        SELECT series, moment::DATE AS day
        FROM unnest(['trial_count', 'payment_count', 'unique_viewers']) AS named(series),
             range(DATE '$as_of' - INTERVAL 1 MONTH - INTERVAL 1 DAY, TIMESTAMP '$as_of',
                   INTERVAL 1 DAY) AS days(moment)
    ) LEFT JOIN (SELECT * FROM released WHERE after_run = 3) USING (series, day)
), compared(check_name, subject, day, found, expected) AS (
    SELECT 'complete', name, NULL::DATE, size::DOUBLE, size::DOUBLE
    FROM (VALUES ('kpis', 12), ('message_lines', 12), ('message', 1), ('chart_definitions', 11))
        AS sizes(name, size)
    UNION ALL
    SELECT 'charted', metric, day, headline_value, chart_value FROM ($report_reconciliation)
    WHERE metric IN ('trials', 'payments', 'cash_in', 'session_minutes', 'views_per_user')
        AND chart_value IS NOT NULL
    UNION ALL
    SELECT 'loaded', series, max(day), arg_max(value, day),
           median(value) FILTER (day < DATE '$as_of' - 1)
    FROM counts GROUP BY series
    UNION ALL
    SELECT 'kept', series, day, counts.value, released.value
    FROM released JOIN counts USING (series, day) WHERE after_run = 1
)
SELECT *, CASE check_name WHEN 'loaded' THEN found >= expected * 0.2
                          WHEN 'kept' THEN expected - found <= expected * 0.01
                          ELSE found IS NOT DISTINCT FROM expected END AS passed
FROM compared
