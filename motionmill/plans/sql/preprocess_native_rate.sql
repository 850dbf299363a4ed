WITH source AS (FROM accel_samples),
${samples},
signals AS (
    SELECT samples.*, recording_id AS run, coalesce(sample_rate, 100) AS rate, 5e-1 AS low,
           20e0 AS high, 4 AS n
    FROM samples LEFT JOIN recordings USING (recording_id)
    WHERE isfinite(rate) AND rate > 40
),
${bandpass},
timed AS (SELECT *, 180000000 AS width FROM filtered),
${fixed_epochs}
SELECT run AS recording_id, epoch_start, rate AS sample_rate, ax, ay, az, svm
FROM epochs JOIN (SELECT DISTINCT run, rate FROM signals) USING (run)
