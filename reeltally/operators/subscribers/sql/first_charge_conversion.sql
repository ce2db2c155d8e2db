SELECT trial_day, count(*) AS trial_users, count(first_charge_day) AS converted_users,
       count(*) FILTER (first_charge_day <= trial_day + INTERVAL 1 MONTH) AS on_time_users,
       converted_users / trial_users AS conversion,
       avg(first_charge_day - trial_day) AS avg_days_to_charge
FROM ($trial_outcomes) GROUP BY trial_day
