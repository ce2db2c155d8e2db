WITH changes AS (
    SELECT user_id, play_start, title_id FROM activity
    WHERE user_id IS NOT NULL AND title_id IS NOT NULL AND play_start IS NOT NULL
    QUALIFY title_id IS DISTINCT FROM
        lag(title_id) OVER (PARTITION BY user_id ORDER BY play_start, title_id)
), sequences AS (
    SELECT user_id, list(title_id ORDER BY play_start, title_id) AS ids
    FROM changes GROUP BY user_id
), paths AS (
    SELECT string_split(path, '>')[:-2]::BIGINT[] AS beginning, next_title_id AS title_id, viewers
    FROM ($viewing_paths)
    UNION ALL
    SELECT [], title_id, count(DISTINCT user_id) AS viewers FROM changes GROUP BY title_id
    HAVING viewers >= 5 AND viewers * 10000 >= (SELECT count(*) FROM sequences)
), endings AS (
    SELECT user_id, ids[-1] AS last_title, matched, ids[len(ids) - matched + 1:] AS beginning
    FROM sequences, (SELECT DISTINCT len(beginning) AS matched FROM paths)
    WHERE matched <= len(ids)
), offered AS (
    SELECT user_id, title_id, max(matched)::INTEGER AS matched_titles,
           arg_max(viewers, matched) AS viewers
    FROM endings JOIN paths USING (beginning)
    WHERE title_id != last_title GROUP BY user_id, title_id
)
SELECT user_id, row_number() OVER preferred::INTEGER AS rank, title_id, matched_titles, viewers
FROM offered
WINDOW preferred AS (PARTITION BY user_id ORDER BY matched_titles DESC, viewers DESC, title_id)
QUALIFY rank <= 3
