WITH days AS (
    SELECT DATE '$as_of' - range::INTEGER AS as_of FROM range(2)
), morning AS (
    WITH runs AS (SELECT as_of, as_of::TIMESTAMP AS known_before FROM days)
    SELECT * FROM ($kpis_by_run)
), later AS (
    WITH runs AS (SELECT as_of, NULL::TIMESTAMP AS known_before FROM days)
    SELECT * FROM ($kpis_by_run)
), compared AS (
    SELECT as_of, metric, morning, later,
           morning.current_value IS DISTINCT FROM later.current_value
               OR morning.previous_value IS DISTINCT FROM later.previous_value AS moved
    FROM morning JOIN later USING (as_of, metric)
), judged AS (
    SELECT *, bool_or(moved AND metric NOT IN ('ltr', 'ltv')) OVER (PARTITION BY as_of) AS is_stale
    FROM compared
)
SELECT as_of, metric,
       1 + is_stale::BIGINT AS releases,
       (is_stale AND moved)::BIGINT AS restatements,
       morning.current_value AS first_value,
       if(is_stale, later.current_value, morning.current_value) AS latest_value,
       latest_value - first_value AS change,
       is_stale AND later.trend != morning.trend AS trend_flipped
FROM judged
