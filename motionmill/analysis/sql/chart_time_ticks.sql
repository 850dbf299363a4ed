WITH spans AS (
    SELECT recording_id, time_bucket(INTERVAL 3 MINUTE, min(sample_time)) AS first_start,
           (epoch_us(max(sample_time)) - epoch_us(first_start)) // 180000000 + 1 AS n_points,
           if(n_points < 1000, 10, 100) AS spacing
    FROM logger_samples WHERE sample_time IS NOT NULL GROUP BY recording_id
)
SELECT recording_id, point_no, n_points, spacing,
       first_start + to_minutes(3 * point_no) AS tick_time,
       strftime(tick_time, '%Y-%m-%d %H:%M:%S') AS tick_label
FROM (SELECT *, unnest(range(0, n_points, spacing)) AS point_no FROM spans)
