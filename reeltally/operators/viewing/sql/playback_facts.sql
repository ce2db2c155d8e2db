SELECT user_id, title_id, play_start, day AS watching_day, minutes AS viewing_time, duration,
       minutes / nullif(duration, 0) AS completion
FROM ($dated_playbacks) JOIN ($title_durations) USING (title_id)
WHERE play_start > TIMESTAMP '$playback_cutoff'
