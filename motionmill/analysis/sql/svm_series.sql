WITH source AS (FROM logger_samples),
${samples},
timed AS (SELECT *, recording_id AS run, 180000000 AS width FROM samples),
${fixed_epochs}
SELECT run AS recording_id, epoch_start,
       row_number() OVER (PARTITION BY run ORDER BY epoch_start) - 1 AS point_no, svm
FROM epochs
