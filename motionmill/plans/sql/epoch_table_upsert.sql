WITH ${feed},
timed AS (SELECT *, recording_id AS run, 180000000 AS width FROM samples),
${fixed_epochs},
loads AS (
    SELECT run, make_timestamp(start) AS epoch_start,
           max(
               CASE WHEN delay <= 60000000 THEN 1 WHEN delay <= 3600000000 THEN 2 ELSE 3 END
           ) AS last_load
    FROM binned GROUP BY ALL
)
SELECT run AS recording_id, epoch_start, n_samples, ax, ay, az, svm, last_load
FROM epochs LEFT JOIN loads USING (run, epoch_start)
