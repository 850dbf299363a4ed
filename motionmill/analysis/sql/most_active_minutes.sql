WITH ${logger_epochs},
days AS (
    SELECT recording_id, epoch_start::DATE AS activity_date, list(svm ORDER BY svm DESC) AS ranked
    FROM epochs GROUP BY ALL
)
SELECT recording_id, activity_date, len(ranked) AS n_epochs, ranked[5] AS top_15_svm,
       ranked[10] AS top_30_svm, ranked[20] AS top_60_svm, ranked[160] AS top_480_svm
FROM days
