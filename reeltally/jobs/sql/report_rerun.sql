WITH runs (as_of, known_before) AS (
    VALUES (DATE '$as_of' - 1, (DATE '$as_of' - 1)::TIMESTAMP), (DATE '$as_of', NULL)
)
SELECT as_of, metric, current_value, previous_value, mom_index, trend FROM ($kpis_by_run)
