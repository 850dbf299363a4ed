WITH ${still_bins},
series AS (
    SELECT *, avg(level) OVER (PARTITION BY recording_id, start::TIME) AS usual,
           avg(level) OVER (PARTITION BY recording_id) AS overall
    FROM (
        SELECT recording_id,
               unnest(generate_series(min(start), max(start), INTERVAL 30 MINUTE)) AS start
        FROM bins GROUP BY recording_id
    )
    LEFT JOIN bins USING (recording_id, start)
)
SELECT recording_id, start AS epoch_start, coalesce(level, usual, overall) AS svm,
       CASE WHEN level IS NOT NULL THEN 'observed' WHEN usual IS NOT NULL THEN 'time_of_day'
            ELSE 'recording_mean' END AS basis
FROM series
