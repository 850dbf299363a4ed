WITH source AS (FROM accel_samples),
${samples},
${segments},
signals AS (
    SELECT *, dense_rank() OVER (ORDER BY recording_id, segment_no) AS run,
           100e0 AS rate, 5e-1 AS low, 20e0 AS high, 4 AS n
    FROM segments
),
${bandpass}
SELECT recording_id, segment_no, time_bucket(INTERVAL 30 SECOND, sample_time) AS epoch_start,
       count(*) AS n_samples, avg(ax) AS ax, avg(ay) AS ay, avg(az) AS az, avg(svm) AS svm
FROM filtered GROUP BY ALL
