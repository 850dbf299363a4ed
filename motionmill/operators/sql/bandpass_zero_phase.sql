WITH forward AS (
    WITH source AS (FROM accel_samples WHERE isfinite(ax) AND isfinite(ay) AND isfinite(az)),
    ${samples},
    ${default_bandpass}
    SELECT recording_id, sample_idx, sample_time, ax, ay, az FROM filtered
),
backward AS (
    WITH source AS (SELECT * REPLACE (-sample_idx AS sample_idx) FROM forward),
    ${samples},
    ${default_bandpass}
    SELECT recording_id, -sample_idx AS sample_idx, sample_time, ax, ay, az FROM filtered
)
SELECT * FROM backward
