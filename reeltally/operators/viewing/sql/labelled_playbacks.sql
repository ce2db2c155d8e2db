-- Dated playbacks with their cleaned genre and kind of device.
SELECT plays.*, coalesce(genre, 'unknown') AS genre,
       coalesce(nullif(lower(trim(split_part(device, '/', 1), ' ')), ''), 'unknown') AS device_kind
FROM ($dated_playbacks) plays
LEFT JOIN (
    SELECT title_id, min(nullif(lower(trim(genre, ' ')), '')) AS genre FROM titles GROUP BY title_id
) USING (title_id)
