WITH ${still_bins},
adjusted AS (
    SELECT recording_id, count(*) AS n_hours, avg(level) AS adjusted_svm
    FROM (
        SELECT recording_id, hour(start), avg(level) AS level
        FROM bins WHERE NOT is_unworn GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT recording_id, 30 * count(*) FILTER (NOT is_unworn) AS worn_minutes,
       30 * count(*) FILTER (is_unworn) AS unworn_minutes,
       coalesce(n_hours, 0)::INT AS hours_covered,
       adjusted_svm, avg(level) AS unadjusted_svm
FROM bins LEFT JOIN adjusted USING (recording_id) GROUP BY ALL
