-- From `timed` (run, sample_time, ax, ay, az, svm, and width in microseconds): each run's `epochs`,
-- counted from its first midnight, with the empty ones.
binned AS (
    SELECT *, epoch_us(min(sample_time::DATE) OVER (PARTITION BY run)) AS origin,
           origin + (epoch_us(sample_time) - origin) // width * width AS start
    FROM timed WHERE sample_time IS NOT NULL
),
epochs AS (
    SELECT run, make_timestamp(start) AS epoch_start, count(sample_time) AS n_samples,
           avg(ax) AS ax, avg(ay) AS ay, avg(az) AS az, avg(svm) AS svm
    FROM (
        SELECT run, unnest(generate_series(min(start), max(start), width)) AS start
        FROM binned GROUP BY run, width
    )
    LEFT JOIN binned USING (run, start)
    GROUP BY run, start
)
