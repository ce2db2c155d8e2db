SELECT watch_days, count(*) AS trial_users,
       count(*) FILTER (first_charge_day <= trial_day + 35) AS converted_users,
       converted_users / trial_users AS conversion
FROM (
    SELECT t.user_id, trial_day, first_charge_day, count(DISTINCT day)::INTEGER AS watch_days
    FROM ($trial_outcomes) t
    LEFT JOIN ($dated_playbacks) a
        ON a.user_id = t.user_id AND day BETWEEN trial_day AND trial_day + 13
    WHERE trial_day >= (SELECT min(play_start)::DATE FROM activity)
      AND trial_day + 35 < DATE '$as_of'
    GROUP BY 1, 2, 3
)
GROUP BY watch_days
