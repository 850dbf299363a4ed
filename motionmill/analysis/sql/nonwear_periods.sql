WITH ${still_bins},
unworn AS (
    SELECT *,
           epoch(start) / 1800 - row_number() OVER (
               PARTITION BY recording_id ORDER BY start
           ) AS island
    FROM bins WHERE is_unworn
)
SELECT recording_id, min(start) AS start_time, max(start) + INTERVAL 30 MINUTE AS end_time,
       count(*) AS n_samples, avg(svm) AS svm,
       avg(temperature) FILTER (isfinite(temperature)) AS temperature
FROM unworn JOIN usable USING (recording_id, start)
GROUP BY recording_id, island
