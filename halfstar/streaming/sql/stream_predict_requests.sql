SELECT request_id, status, prediction FROM ({{answered_requests}})
