-- The trials that conversion prediction scores, whether they converted, and the rule it must
-- rival: the more playbacks in the first two weeks, the likelier to pay.
SELECT t.user_id, trial_day, coalesce(first_charge_day <= trial_day + 35, FALSE) AS converted,
       count(play_start) AS rule
FROM ($trial_outcomes) t
LEFT JOIN activity a
    ON a.user_id = t.user_id AND play_start::DATE BETWEEN trial_day AND trial_day + 13
WHERE date_diff('month', trial_day, DATE '$as_of') = 2
GROUP BY 1, 2, 3
