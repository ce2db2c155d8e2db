SELECT * FROM ($daily_session_minutes) LEFT JOIN ($daily_completion) USING (day)
