WITH source AS (FROM accel_samples),
${samples},
timed AS (SELECT *, recording_id AS run, 420000000 AS width FROM samples),
${fixed_epochs}
SELECT run AS recording_id, epoch_start, ax, ay, az, svm FROM epochs
