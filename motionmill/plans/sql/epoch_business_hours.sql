WITH source AS (FROM logger_samples WHERE sample_time IS NOT NULL),
${samples},
starts AS (
    FROM (
        SELECT recording_id, unnest(generate_series(
            min(sample_time)::DATE - INTERVAL 4 DAY, max(sample_time), INTERVAL 1 HOUR
        )) AS epoch_start
        FROM samples GROUP BY recording_id
    )
    WHERE isodow(epoch_start) <= 5 AND hour(epoch_start) BETWEEN 9 AND 16
),
occupied AS (
    SELECT s.recording_id, epoch_start, count(*) AS n_samples,
           avg(ax) AS ax, avg(ay) AS ay, avg(az) AS az, avg(svm) AS svm
    FROM samples s
    ASOF JOIN starts b ON s.recording_id = b.recording_id AND sample_time >= epoch_start
    GROUP BY ALL
)
SELECT recording_id, epoch_start, ax, ay, az, svm
FROM starts LEFT JOIN occupied USING (recording_id, epoch_start)
QUALIFY count(n_samples) OVER (PARTITION BY recording_id ORDER BY epoch_start) > 0
