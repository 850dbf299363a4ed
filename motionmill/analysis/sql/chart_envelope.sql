WITH ${logger_epochs},
placed AS (
    SELECT *, date_diff('minute', min(epoch_start) OVER whole, epoch_start) // 3 AS p,
           date_diff(
               'minute', min(epoch_start) OVER whole, max(epoch_start) OVER whole
           ) // 3 + 1 AS n
    FROM epochs WINDOW whole AS (PARTITION BY recording_id)
)
SELECT recording_id, (p * 500 // n)::INT AS slot, count(*) AS n_epochs,
       min(epoch_start) AS first_start, max(epoch_start) AS last_start,
       arg_min(svm, p) AS first_svm, arg_max(svm, p) AS last_svm, min(svm) AS min_svm,
       max(svm) AS max_svm
FROM placed GROUP BY ALL
