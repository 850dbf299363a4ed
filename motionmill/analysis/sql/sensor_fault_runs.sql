WITH source AS (FROM accel_samples),
${samples},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY sample_idx) AS i
    FROM samples LEFT JOIN recordings USING (recording_id)
),
faulty AS (
    SELECT *, 'missing' AS fault, 1 AS shortest, NULL AS reading FROM numbered WHERE svm IS NULL
    UNION ALL
    SELECT *, 'stuck', 50, [ax, ay, az] FROM numbered WHERE svm IS NOT NULL
    UNION ALL
    SELECT *, 'clipped', 3, NULL
    FROM numbered WHERE range_g > 0 AND greatest(abs(ax), abs(ay), abs(az)) >= range_g
)
SELECT recording_id, fault, min(sample_idx) AS first_idx, max(sample_idx) AS last_idx,
       count(*) AS n_samples, min(sample_time) AS start_time, max(sample_time) AS end_time
FROM (
    SELECT *, i - row_number() OVER (PARTITION BY recording_id, fault, reading ORDER BY i) AS island
    FROM faulty
)
GROUP BY recording_id, fault, shortest, reading, island
HAVING count(*) >= shortest
