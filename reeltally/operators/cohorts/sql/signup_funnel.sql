SELECT cohort, count(*) AS signed_up, count(trial_day) AS tried,
       count(first_charge_day) AS charged, count(*) FILTER (charged_months >= 2) AS renewed
FROM ($first_cohorts) LEFT JOIN ($trial_outcomes) USING (user_id)
GROUP BY cohort
