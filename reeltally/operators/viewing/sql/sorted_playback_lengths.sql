-- Each day's playback lengths in order, among which an estimated percentile must fall.
SELECT day, list(minutes ORDER BY minutes) AS lengths
FROM ($dated_playbacks) WHERE minutes IS NOT NULL GROUP BY day
