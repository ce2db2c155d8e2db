WITH printed AS (
    SELECT *, [
        if(position < 3 AND metric IN ('trials', 'payments', 'cash_in', 'unique_viewers'),
           printf('%.0f', number),
           regexp_replace(printf('%.2f', if(number = 0, 0, number)), '0$$', ''))
        FOR number, position IN [current_value, previous_value, mom_index]
    ] AS numbers
    FROM ($kpi_report)
)
SELECT report_day, ordinal,
       metric || '(' || unit || '): ' || coalesce(numbers[1], 'n/a')
       || ' (' || coalesce(numbers[2], 'n/a') || ') MoM index: '
       || if(trend = 'up', '📈✅', '📉🔻') || ' ' || coalesce(numbers[3] || '%', 'n/a') AS line
FROM printed
