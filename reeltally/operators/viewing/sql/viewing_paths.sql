WITH RECURSIVE changes AS (
    SELECT user_id, play_start, title_id FROM activity
    WHERE user_id IS NOT NULL AND title_id IS NOT NULL AND play_start IS NOT NULL
    QUALIFY title_id IS DISTINCT FROM
        lag(title_id) OVER (PARTITION BY user_id ORDER BY play_start, title_id)
), steps AS (
    SELECT user_id, title_id, count(DISTINCT user_id) OVER () AS all_users,
           row_number() OVER (PARTITION BY user_id ORDER BY play_start, title_id) AS step
    FROM changes
), occurrences AS (
    SELECT user_id, step, all_users, [title_id] AS ids,
           count(DISTINCT user_id) OVER (PARTITION BY title_id) AS viewers, NULL::BIGINT AS before
    FROM steps
    UNION ALL
    SELECT s.user_id, s.step, s.all_users, list_append(ids, title_id),
           count(DISTINCT s.user_id) OVER (PARTITION BY ids, title_id), o.viewers
    FROM occurrences o JOIN steps s ON s.user_id = o.user_id AND s.step = o.step + 1
    WHERE o.viewers >= 5
)
SELECT DISTINCT array_to_string(ids, '>') AS path, len(ids)::INTEGER AS path_length,
       ids[-1] AS next_title_id, viewers, viewers / before AS confidence
FROM occurrences
WHERE len(ids) > 1 AND viewers >= 5 AND viewers * 10000 >= all_users
