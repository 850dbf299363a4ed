WITH source AS (FROM accel_samples),
${samples},
kept AS (
    SELECT *, count(*) OVER (PARTITION BY recording_id, sample_time) AS n_copies
    FROM samples WHERE sample_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY recording_id, sample_time
        ORDER BY list_count([ax, ay, az]) DESC, sample_idx) = 1
)
SELECT recording_id, sample_time,
       row_number() OVER (PARTITION BY recording_id ORDER BY sample_time) - 1 AS sample_no,
       sample_idx, ax, ay, az, n_copies
FROM kept
