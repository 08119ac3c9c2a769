SELECT request_id, event_id, rating, delay_seconds FROM ({{request_outcomes}})
