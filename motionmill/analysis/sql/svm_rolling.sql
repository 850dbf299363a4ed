WITH ${logger_epochs}
SELECT recording_id, epoch_start, svm, count(*) OVER around AS n_epochs,
       avg(svm) OVER around AS rolling_mean, median(svm) OVER around AS rolling_median
FROM epochs
WINDOW around AS (
    PARTITION BY recording_id ORDER BY epoch_start
    RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 15 MINUTE FOLLOWING
)
