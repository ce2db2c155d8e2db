WITH arrived AS (
    SELECT *, DATE '$as_of' - day AS age
    FROM ($counted_rows)
    WHERE day < DATE '$as_of' AND coalesce(recorded_at < DATE '$as_of', TRUE)
), recent AS (
    SELECT metric, day, age, count(*) AS reported_count FROM arrived WHERE age <= 42 GROUP BY ALL
)
SELECT metric, day, reported_count, arrived_share,
       reported_count / nullif(arrived_share, 0) AS expected_count
FROM (
    SELECT *, (
        SELECT avg(coalesce(old.recorded_at::DATE - old.day < recent.age, TRUE)::INTEGER)
        FROM arrived old WHERE old.metric = recent.metric AND old.age > 42
    ) AS arrived_share
    FROM recent
)
