WITH ${logger_epochs},
pairs AS (
    SELECT a.recording_id, a.svm >= 4e-2 AS was_active, b.svm >= 4e-2 AS is_active
    FROM epochs a JOIN epochs b
      ON a.recording_id = b.recording_id AND b.epoch_start = a.epoch_start + INTERVAL 3 MINUTE
)
SELECT recording_id, count(*) AS n_transitions,
       avg((NOT is_active)::INT) FILTER (was_active) AS active_to_rest,
       avg(is_active::INT) FILTER (NOT was_active) AS rest_to_active
FROM pairs GROUP BY ALL
