WITH plays AS (
    SELECT user_id, play_start, unnest(['day', 'week', 'month']) AS grain
    FROM activity WHERE user_id IS NOT NULL AND play_start IS NOT NULL
), periods AS (
    SELECT grain, date_trunc(grain, play_start)::DATE AS period_start,
           count(*) AS views, list(DISTINCT user_id) AS viewers
    FROM plays GROUP BY ALL
), compared AS (
    SELECT *, CASE grain
        WHEN 'day' THEN (period_start + 1 - INTERVAL 1 MONTH)::DATE - 1
        WHEN 'week' THEN period_start - 7
        ELSE (period_start - INTERVAL 1 MONTH)::DATE
    END AS earlier_start
    FROM periods
)
SELECT own.grain, own.period_start, earlier_start, own.views,
       len(list_intersect(own.viewers, coalesce(earlier.viewers, []))) AS kept_viewers,
       len(own.viewers) - kept_viewers AS won_viewers,
       coalesce(len(earlier.viewers), 0) - kept_viewers AS lost_viewers
FROM compared AS own
LEFT JOIN periods AS earlier ON earlier.grain = own.grain AND earlier.period_start = earlier_start
