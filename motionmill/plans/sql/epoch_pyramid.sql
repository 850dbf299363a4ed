WITH source AS (FROM accel_samples),
${samples}
SELECT recording_id, binsize, time_bucket(to_seconds(seconds), sample_time) AS epoch_start,
       count(*) AS n_samples, count(svm) AS n_valid, avg(svm) AS svm, max(svm) AS max_svm
FROM (
    SELECT *, unnest(['1S', '30S', '3T', '1H', '1D']) AS binsize,
           unnest([1, 30, 180, 3600, 86400]) AS seconds
    FROM samples WHERE sample_time IS NOT NULL
)
GROUP BY ALL
