-- The playbacks that have a start, with their day and length.
SELECT *, play_start::DATE AS day, date_diff('microsecond', play_start, play_end) / 6e7 AS minutes
FROM activity
WHERE play_start IS NOT NULL
