WITH visits AS (
    SELECT DISTINCT user_id, day AS visit FROM ($dated_playbacks) WHERE user_id IS NOT NULL
)
SELECT day, count(DISTINCT user_id) FILTER (visit = day) AS viewers_1d,
       count(DISTINCT user_id) FILTER (visit > day - 7) AS viewers_7d,
       count(DISTINCT user_id) AS viewers_30d,
       viewers_1d / viewers_30d AS stickiness
FROM (SELECT DISTINCT visit AS day FROM visits) JOIN visits ON visit BETWEEN day - 29 AND day
GROUP BY day
