WITH source AS (FROM accel_samples),
${samples},
covered AS (
    SELECT DISTINCT s.recording_id, sample_idx, svm,
           coalesce(lower(trim(activity, ' ')), 'unlabelled') AS activity
    FROM usable s LEFT JOIN activity_labels l
      ON l.recording_id = s.recording_id AND start_time <= sample_time AND sample_time < end_time
     AND trim(activity, ' ') != ''
)
SELECT recording_id, activity, count(*) AS n_samples, avg(svm) AS mean_svm, max(svm) AS max_svm
FROM covered GROUP BY ALL
