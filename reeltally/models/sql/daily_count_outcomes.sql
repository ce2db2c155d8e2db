-- The days that the daily forecast covers, their counts, and the rule it must beat: repeating the
-- mean of the four weeks before.
WITH span AS (
    SELECT (DATE '$as_of' - INTERVAL 1 MONTH)::DATE - 1 AS first_day
), counts AS (
    SELECT metric, day, count(*) AS value FROM ($counted_rows) GROUP BY ALL
), recent AS (
    SELECT metric, sum(value) / 28 AS mean
    FROM counts WHERE (SELECT first_day FROM span) - day BETWEEN 1 AND 28 GROUP BY metric
), days AS (
    SELECT first_day + unnest(range(DATE '$as_of' - first_day))::INTEGER AS day FROM span
)
SELECT metric, day, coalesce(value, 0) AS actual, coalesce(mean, 0) AS rule
FROM (SELECT unnest(['trials', 'payments', 'views']) AS metric, day FROM days)
LEFT JOIN counts USING (metric, day) LEFT JOIN recent USING (metric)
