WITH ${winning_revisions},
source AS (
    FROM accel_samples ANTI JOIN winners USING (recording_id, sample_idx)
    UNION ALL BY NAME FROM winners WHERE NOT is_deleted
),
${samples},
${default_bandpass},
timed AS (SELECT *, 180000000 AS width FROM filtered),
${fixed_epochs}
SELECT run AS recording_id, epoch_start, ax, ay, az, svm,
       run IN (SELECT recording_id FROM sample_revisions) AS was_revised
FROM epochs
