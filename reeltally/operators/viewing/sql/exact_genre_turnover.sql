WITH watched AS (
    SELECT date_trunc('month', play_start)::DATE AS month, genre, user_id, count(*) AS views
    FROM ($labelled_playbacks) WHERE user_id IS NOT NULL AND play_start IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT (month + INTERVAL 1 MONTH)::DATE AS month, genre, user_id, TRUE AS was_in_genre
    FROM watched
), compared AS (
    SELECT * FROM watched FULL JOIN earlier USING (month, genre, user_id)
), moves AS (
    SELECT month, genre, views, CASE
        WHEN views > 0 AND was_in_genre THEN 'kept'
        WHEN views > 0 THEN if(
            EXISTS (FROM earlier WHERE month = compared.month AND user_id = compared.user_id),
            'switched_in', 'won'
        )
        WHEN EXISTS (FROM watched WHERE month = compared.month AND user_id = compared.user_id)
            THEN 'switched_out'
        ELSE 'lost'
    END AS kind
    FROM compared WHERE month IN (SELECT month FROM watched)
)
SELECT month, genre, coalesce(sum(views), 0)::BIGINT AS views,
       count(*) FILTER (kind = 'kept') AS kept_viewers,
       count(*) FILTER (kind = 'switched_in') AS switched_in_viewers,
       count(*) FILTER (kind = 'won') AS won_viewers,
       count(*) FILTER (kind = 'switched_out') AS switched_out_viewers,
       count(*) FILTER (kind = 'lost') AS lost_viewers
FROM moves GROUP BY month, genre
