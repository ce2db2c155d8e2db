WITH plays AS (
    SELECT * FROM activity WHERE play_end > play_start
), changes AS (
    SELECT play_start AS instant, 1 AS step FROM plays
    UNION ALL SELECT play_end, -1 FROM plays
    UNION ALL SELECT play_start::DATE::TIMESTAMP, 0 FROM plays
), levels AS (
    SELECT instant, sum(sum(step)) OVER (ORDER BY instant) AS running FROM changes GROUP BY instant
)
SELECT instant::DATE AS day, running::BIGINT AS peak, instant AS peak_at
FROM levels
WHERE instant::DATE IN (SELECT play_start::DATE FROM plays)
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY running DESC, instant) = 1
