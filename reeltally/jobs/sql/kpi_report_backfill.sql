WITH runs AS (
    SELECT DATE '$as_of' - range::INTEGER AS as_of, NULL::TIMESTAMP AS known_before FROM range(25)
)
SELECT * EXCLUDE (ordinal, unit) FROM ($kpis_by_run)
