-- Each KPI's two values, dated by the days they measure.
SELECT metric AS series,
       unnest([report_day, (DATE '$as_of' - INTERVAL 1 MONTH)::DATE - 1]) AS day,
       unnest([current_value, previous_value]) AS value
FROM ($kpi_report)
