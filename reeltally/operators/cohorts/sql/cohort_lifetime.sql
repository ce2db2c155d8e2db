SELECT cohort, cohort_rank,
       coalesce(sum(retention) FILTER (step BETWEEN 1 AND $horizon), 0) AS lifetime
FROM ($retention_by_position) GROUP BY cohort, cohort_rank
