SELECT DISTINCT user_id, title_id, play_start, play_end, day AS watching_day FROM ($dated_playbacks)
