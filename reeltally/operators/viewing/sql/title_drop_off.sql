SELECT title_id, tenth, count(*) AS playbacks,
       count(*) FILTER (seen >= tenth - 1 AND seen < tenth) AS stopped,
       count(*) FILTER (seen >= tenth) AS reached,
       reached / playbacks AS reached_share
FROM (
    SELECT title_id, minutes * 10 / duration AS seen, unnest(range(1, 11))::INTEGER AS tenth
    FROM ($dated_playbacks) JOIN ($longest_durations) USING (title_id)
    WHERE minutes >= 0
)
GROUP BY title_id, tenth
