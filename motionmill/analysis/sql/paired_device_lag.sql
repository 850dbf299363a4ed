WITH ${logger_epochs},
worn AS (SELECT epochs.*, subject_id FROM epochs JOIN recordings USING (recording_id)),
lags AS (
    SELECT a.recording_id AS recording_a, b.recording_id AS recording_b, lag_minutes,
           count(*) AS n_epochs,
           corr(a.svm, b.svm) AS correlation, avg(b.svm - a.svm) AS mean_difference
    FROM (SELECT *, unnest(generate_series(-30, 30, 3))::INT AS lag_minutes FROM worn) a
    JOIN worn b ON a.subject_id = b.subject_id AND a.recording_id < b.recording_id
               AND b.epoch_start = a.epoch_start + to_minutes(lag_minutes)
    GROUP BY ALL HAVING count(*) >= 100 AND max(a.svm) > min(a.svm) AND max(b.svm) > min(b.svm)
)
SELECT * FROM (
    FROM lags
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY recording_a, recording_b) - 1e-9
)
QUALIFY lag_minutes = min(lag_minutes) OVER (PARTITION BY recording_a, recording_b)
