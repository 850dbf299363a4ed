WITH source AS (FROM accel_samples),
${samples},
signals AS (
    SELECT *, recording_id AS run, 100e0 AS rate, 1e0 AS low, 10e0 AS high, 3 AS n FROM samples
),
${bandpass}
SELECT recording_id, sample_idx, az AS az_filtered FROM filtered
