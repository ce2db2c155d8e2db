WITH runs AS (SELECT DATE '$as_of' AS as_of, NULL::TIMESTAMP AS known_before)
SELECT * EXCLUDE (as_of) FROM ($kpis_by_run) ORDER BY ordinal
