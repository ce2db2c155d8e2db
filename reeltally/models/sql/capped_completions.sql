-- The observations that user and title effects are fitted to.
SELECT user_id, title_id, least(minutes / duration, 1) AS completion
FROM ($dated_playbacks) JOIN ($longest_durations) USING (title_id)
WHERE user_id IS NOT NULL AND minutes > 0
