WITH ${rates},
steps AS (
    SELECT recording_id, epoch_us(sample_time)
           - lag(epoch_us(sample_time)) OVER (PARTITION BY recording_id ORDER BY sample_idx) AS step
    FROM accel_samples WHERE sample_time IS NOT NULL QUALIFY step > 0
)
SELECT recording_id, count(step) AS n_intervals, median(step) AS median_micros,
       1000000 / median_micros AS measured_rate, rate AS assumed_rate,
       abs(measured_rate - rate) > 2e-2 * rate AS mismatch
FROM rates LEFT JOIN steps USING (recording_id)
GROUP BY recording_id, rate
