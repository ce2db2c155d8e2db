SELECT * FROM ($kpi_report)
