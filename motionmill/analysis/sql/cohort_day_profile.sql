WITH ${logger_epochs},
levels AS (
    SELECT recording_id, if(isodow(epoch_start) > 5, 'weekend', 'weekday') AS day_type,
           hour(epoch_start)::INT AS hour_of_day, avg(svm) AS svm
    FROM epochs GROUP BY ALL
)
SELECT coalesce(cohort, 'unknown') AS cohort, day_type, hour_of_day, count(*) AS n_recordings,
       avg(svm) AS mean_svm, median(svm) AS median_svm, stddev_samp(svm) AS sd_svm
FROM levels LEFT JOIN recordings USING (recording_id) GROUP BY ALL
