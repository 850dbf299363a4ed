WITH source AS (FROM accel_samples),
${samples},
${default_bandpass}
SELECT recording_id, sample_idx, sample_time, ax, ay, az FROM filtered
