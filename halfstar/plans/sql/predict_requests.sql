SELECT request_id, user_id, movie_id, ts, prediction, n_unseen FROM ({{answered_requests}})
