-- Each fast recording's usable declared rate, or the default.
rates AS (
    SELECT recording_id, if(isfinite(sample_rate) AND sample_rate > 0, sample_rate, 100) AS rate
    FROM (SELECT DISTINCT recording_id FROM accel_samples) LEFT JOIN recordings USING (recording_id)
)
