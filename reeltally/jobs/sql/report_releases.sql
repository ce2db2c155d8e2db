WITH morning AS (
    WITH payments AS (
        SELECT * FROM payments WHERE coalesce(recorded_at < DATE '$as_of', TRUE)
    ), activity AS (
        SELECT * FROM activity WHERE coalesce(recorded_at < DATE '$as_of', TRUE)
    )
    SELECT section, series, day, value FROM ($daily_report_run)
)
SELECT unnest([1, 2]) AS after_run, 1 AS release_number, *, NULL::DOUBLE AS replaced_value
FROM morning
UNION ALL
SELECT 3, 2, section, series, day, latest.value, morning.value
FROM ($daily_report_run) AS latest LEFT JOIN morning USING (section, series, day)
