-- The loggers' occupied half hours, and whether each is unworn: still, and next to a still one.
source AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, sample_time) AS start FROM logger_samples),
${samples},
bins AS (
    SELECT *, is_still AND count(*) FILTER (is_still) OVER (
        PARTITION BY recording_id ORDER BY start
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING
            AND INTERVAL 30 MINUTE FOLLOWING) > 1 AS is_unworn
    FROM (
        SELECT recording_id, start, avg(svm) AS level,
               count(*) >= 5
                   AND greatest(stddev_pop(ax), stddev_pop(ay), stddev_pop(az)) < 13e-3 AS is_still
        FROM usable GROUP BY ALL
    )
)
