WITH source AS (FROM accel_samples),
${samples},
binned AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, sample_time) AS epoch_start,
           avg(m) OVER (PARTITION BY recording_id, epoch_start) AS mean_m
    FROM usable
)
SELECT recording_id, epoch_start, count(*) AS n_samples, avg(svm) AS svm,
       avg(abs(m - mean_m)) AS mad,
       median(m) AS median_m, stddev_pop(ax) AS sd_x, stddev_pop(ay) AS sd_y,
       stddev_pop(az) AS sd_z,
       degrees(atan2(avg(az), sqrt(pow(avg(ax), 2) + pow(avg(ay), 2)))) AS tilt_degrees
FROM binned GROUP BY ALL
