WITH plays AS (
    SELECT user_id, title_id, play_start, greatest(play_start, play_end) AS ends
    FROM activity WHERE user_id IS NOT NULL AND play_start IS NOT NULL
), openings AS (
    SELECT user_id, play_start AS session_start
    FROM (SELECT user_id, play_start, max(ends) AS ends FROM plays GROUP BY ALL)
    QUALIFY coalesce(play_start - INTERVAL 30 MINUTE > max(ends) OVER (
        PARTITION BY user_id ORDER BY play_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), TRUE)
)
SELECT plays.user_id, session_start, max(ends) AS session_end, count(*) AS playbacks,
       count(DISTINCT title_id) AS distinct_titles,
       date_diff('microsecond', session_start, session_end) / 6e7 AS session_minutes
FROM plays ASOF JOIN openings ON plays.user_id = openings.user_id AND play_start >= session_start
GROUP BY 1, 2
