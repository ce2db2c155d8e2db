SELECT period,
       max(value) FILTER (metric = 'cac') AS cac,
       max(value) FILTER (metric = 'ltv') AS ltv,
       max(value) FILTER (metric = 'ltr') AS ltr
FROM (
    SELECT metric, unnest(['current', 'previous']) AS period,
           unnest([current_value, previous_value]) AS value
    FROM ($kpi_report)
)
GROUP BY period
