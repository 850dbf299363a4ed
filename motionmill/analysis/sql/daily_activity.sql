WITH ${logger_epochs}
SELECT recording_id, epoch_start::DATE AS activity_date, count(*) AS n_epochs, avg(svm) AS mean_svm,
       3 * count(*) FILTER (svm < 4e-2) AS inactive_minutes,
       3 * count(*) FILTER (svm >= 4e-2 AND svm < 1e-1) AS light_minutes,
       3 * count(*) FILTER (svm >= 1e-1 AND svm < 4e-1) AS moderate_minutes,
       3 * count(*) FILTER (svm >= 4e-1) AS vigorous_minutes,
       count(*) >= 320 AS is_valid_day
FROM epochs GROUP BY ALL
