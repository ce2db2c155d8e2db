SELECT metric, day, count(*) AS final_count,
       count(*) FILTER (recorded_at IS NULL OR recorded_at < day + 1) AS reported_count,
       (final_count - reported_count) / final_count AS late_share,
       greatest(max(recorded_at::DATE - day), 0)::INTEGER AS max_delay_days
FROM ($counted_rows) GROUP BY metric, day
