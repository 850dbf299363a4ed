WITH ${logger_epochs},
active AS (
    SELECT *, epoch_start - INTERVAL 6 MINUTE > lag(epoch_start) OVER in_time AS opens
    FROM epochs WHERE svm >= 1e-1 WINDOW in_time AS (PARTITION BY recording_id ORDER BY epoch_start)
)
SELECT recording_id, min(epoch_start) AS start_time,
       max(epoch_start) + INTERVAL 3 MINUTE AS end_time,
       count(*) AS n_active, avg(svm) AS mean_svm, max(svm) AS max_svm
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY recording_id ORDER BY epoch_start) AS bout
    FROM active
)
GROUP BY recording_id, bout HAVING count(*) >= 4
