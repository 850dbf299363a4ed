WITH source AS (FROM logger_samples),
${samples},
timed AS (SELECT *, recording_id AS run, 3600000000 AS width FROM samples),
${fixed_epochs}
SELECT run AS recording_id,
       row_number() OVER (PARTITION BY run ORDER BY epoch_start) + 1 AS file_line,
       if(max(hour(epoch_start)) OVER (PARTITION BY run) = 0,
          strftime(epoch_start, '%Y-%m-%d'),
          strftime(epoch_start, '%Y-%m-%d %H:%M:%S')) AS time_text,
       ax, ay, az, svm
FROM epochs
