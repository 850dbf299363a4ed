WITH source AS (FROM logger_samples),
${samples},
timed AS (SELECT *, recording_id AS run, 5400000000 AS width FROM samples),
${fixed_epochs},
channels AS (
    SELECT run, make_timestamp(start) AS epoch_start,
           avg(temperature) FILTER (isfinite(temperature)) AS temperature,
           avg(lux) FILTER (isfinite(lux)) AS lux
    FROM binned GROUP BY ALL
)
SELECT run AS recording_id, epoch_start, ax, ay, az, temperature, lux, svm
FROM epochs LEFT JOIN channels USING (run, epoch_start)
