WITH ${checked_requests}
SELECT request_id, recording_id, status, if(status = 'ok', width, NULL) AS bin_micros FROM checked
