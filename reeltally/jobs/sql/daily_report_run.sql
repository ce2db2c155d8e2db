SELECT DATE '$as_of' AS as_of, 'kpi' AS section, * FROM ($kpi_points)
UNION ALL
SELECT DATE '$as_of', * FROM ($trend_chart_data)
