SELECT user_id, session_start, session_end, playbacks FROM ($viewing_sessions)
