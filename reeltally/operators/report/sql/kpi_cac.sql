SELECT metric, current_value, previous_value, mom_index, trend
FROM ($kpi_report) WHERE metric = 'cac'
