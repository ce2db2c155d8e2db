SELECT *
FROM (
    SELECT day, count(*) AS views, count(DISTINCT user_id) AS viewers,
           avg(minutes) AS avg_session_time
    FROM ($dated_playbacks) WHERE play_start > TIMESTAMP '$playback_cutoff' GROUP BY day
)
LEFT JOIN (
    SELECT watching_day AS day, avg(completion) AS avg_completion FROM ($playback_facts) GROUP BY 1
) USING (day)
