-- The playbacks of the report's window.
SELECT *
FROM ($dated_playbacks)
WHERE play_start > TIMESTAMP '$playback_cutoff'
  AND day BETWEEN (DATE '$as_of' - INTERVAL 1 MONTH)::DATE - 1 AND DATE '$as_of' - 1
