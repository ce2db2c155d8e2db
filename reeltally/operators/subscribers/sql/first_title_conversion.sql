SELECT title_id, count(*) AS trial_users,
       count(*) FILTER (first_charge_day <= trial_day + 35) AS converted_users,
       converted_users / trial_users AS conversion
FROM (
    SELECT trial_day, first_charge_day, title_id
    FROM ($trial_outcomes) t
    LEFT JOIN ($dated_playbacks) a
        ON a.user_id = t.user_id AND day BETWEEN trial_day AND trial_day + 13
        AND title_id IS NOT NULL
    WHERE trial_day >= (SELECT min(play_start)::DATE FROM activity)
      AND trial_day + 35 < DATE '$as_of'
    QUALIFY row_number() OVER (PARTITION BY t.user_id ORDER BY play_start, title_id) = 1
)
GROUP BY title_id
