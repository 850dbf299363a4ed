-- The loggers' occupied 3-minute epochs and hours.
source AS (FROM logger_samples),
${samples},
epochs AS (
    SELECT recording_id, time_bucket(INTERVAL 3 MINUTE, sample_time) AS epoch_start, avg(svm) AS svm
    FROM usable GROUP BY ALL
),
hours AS (
    SELECT recording_id, time_bucket(INTERVAL 1 HOUR, sample_time) AS epoch_start, avg(svm) AS svm
    FROM usable GROUP BY ALL
)
