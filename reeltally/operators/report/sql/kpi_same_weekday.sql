WITH runs AS (
    SELECT DATE '$as_of' - 7 * range::INTEGER AS as_of, NULL::TIMESTAMP AS known_before
    FROM range(5)
), history AS (
    $kpis_by_run
), usual AS (
    SELECT metric, avg(current_value) AS weekday_mean
    FROM history WHERE as_of < DATE '$as_of' GROUP BY metric
)
SELECT metric, current_value, mom_index, weekday_mean,
       current_value / nullif(weekday_mean, 0) * 100 AS weekday_index
FROM history JOIN usual USING (metric) WHERE as_of = DATE '$as_of'
