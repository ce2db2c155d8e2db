WITH lifetimes AS (
    SELECT horizon, cohort_rank,
           coalesce(sum(retention) FILTER (step BETWEEN 1 AND horizon), 0) AS lifetime
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS horizon FROM ($retention_by_position))
    GROUP BY horizon, cohort_rank
)
SELECT horizon, newest.cohort_rank AS cohorts, avg(older.lifetime) AS mean_lifetime,
       mean_lifetime * $price AS ltr
FROM lifetimes newest JOIN lifetimes older USING (horizon)
WHERE older.cohort_rank <= newest.cohort_rank
GROUP BY 1, 2
