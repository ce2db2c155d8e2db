SELECT * FROM ($title_durations)
WHERE title_id IN (SELECT title_id FROM activity WHERE play_start > TIMESTAMP '$playback_cutoff')
