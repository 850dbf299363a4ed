WITH source AS (FROM accel_samples),
${samples},
${rates},
signals AS (
    SELECT *, dense_rank() OVER (ORDER BY recording_id, band) AS run, 4 AS n
    FROM (
        SELECT * REPLACE (m - 1 AS ax), unnest(['motion', 'tremor', 'vibration']) AS band,
               unnest([5e-1, 3, 8]) AS low, unnest([3e0, 8, 20]) AS high
        FROM usable JOIN rates USING (recording_id)
    )
    WHERE high < rate / 2
),
${bandpass}
SELECT recording_id, band, time_bucket(INTERVAL 30 SECOND, sample_time) AS epoch_start,
       count(*) AS n_samples, sqrt(avg(ax * ax)) AS rms
FROM filtered GROUP BY ALL
