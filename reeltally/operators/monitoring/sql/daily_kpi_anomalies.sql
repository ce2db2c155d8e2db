WITH days AS (
    SELECT metric, day, count(*) AS value FROM ($counted_rows) GROUP BY ALL
)
SELECT d.metric, d.day, d.value,
       if(count(b.value) >= 7, avg(b.value), NULL) AS baseline_mean,
       if(min(b.value) < max(b.value), (d.value - baseline_mean) / stddev_samp(b.value), NULL)
           AS z_score,
       coalesce(abs(z_score) > 3, FALSE) AS is_anomaly
FROM days d LEFT JOIN days b ON b.metric = d.metric AND b.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY 1, 2, 3
