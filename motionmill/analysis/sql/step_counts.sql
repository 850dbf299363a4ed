WITH source AS (FROM accel_samples),
${samples},
${rates},
signals AS (
    SELECT * REPLACE (m - 1 AS ax), recording_id AS run, 5e-1 AS low, 3e0 AS high, 4 AS n
    FROM usable JOIN rates USING (recording_id) WHERE rate > 6
),
${bandpass}
SELECT recording_id, time_bucket(INTERVAL 1 MINUTE, sample_time) AS epoch_start,
       count(*) AS n_samples, count(*) FILTER (is_step) AS n_steps
FROM (
    SELECT *, ax > 1e-1 AND ax > lag(ax) OVER written AND ax >= lead(ax) OVER written AS is_step
    FROM filtered WINDOW written AS (PARTITION BY recording_id ORDER BY sample_idx)
)
GROUP BY ALL
