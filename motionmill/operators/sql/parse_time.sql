WITH ${time_text}
SELECT recording_id, sample_idx, time_format, status, sample_time, accepted FROM parsed
