WITH source AS (FROM accel_samples),
${samples},
ordered AS (
    SELECT *, bool_or(svm IS NULL) OVER written AS is_lost,
           epoch_us(sample_time) - lag(epoch_us(sample_time) IGNORE NULLS) OVER written AS step
    FROM samples WINDOW written AS (PARTITION BY recording_id ORDER BY sample_idx)
)
SELECT recording_id, source_kind IS NOT NULL AS is_listed, count(sample_idx) AS n_samples,
       count(sample_idx) - count(sample_time) AS n_untimed,
       count(sample_idx) - count(svm) AS n_incomplete,
       count(*) FILTER (is_lost) AS n_lost_to_filter,
       count(sample_time) - count(DISTINCT sample_time) AS n_repeated_times,
       count(*) FILTER (step < 0) AS n_backward, count(*) FILTER (step > 1000000) AS n_gaps,
       min(sample_time) AS first_time, max(sample_time) AS last_time,
       coalesce(date_diff('minute', time_bucket(INTERVAL 3 MINUTE, first_time),
                          time_bucket(INTERVAL 3 MINUTE, last_time)) // 3 + 1, 0) AS n_epochs
FROM ordered FULL JOIN recordings USING (recording_id)
WHERE sample_idx IS NOT NULL OR source_kind = 'accel'
GROUP BY recording_id, source_kind
