WITH ${time_text},
source AS (FROM parsed WHERE accepted),
${samples},
timed AS (SELECT *, recording_id AS run, 250000 AS width FROM samples),
${fixed_epochs}
SELECT run AS recording_id, epoch_start, ax, ay, az, svm FROM epochs
