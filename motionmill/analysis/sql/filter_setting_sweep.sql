WITH source AS (FROM accel_samples),
${samples},
signals AS (
    SELECT *, dense_rank() OVER (ORDER BY recording_id, setting) AS run, 100e0 AS rate, 4 AS n
    FROM (
        SELECT *, unnest(['0.5-20', '0.2-15', '1-10']) AS setting,
               unnest([5e-1, 2e-1, 1]) AS low, unnest([20e0, 15, 10]) AS high
        FROM samples
    )
),
${bandpass},
epochs AS (
    SELECT recording_id, coalesce(setting, 'off') AS setting,
           time_bucket(INTERVAL 30 SECOND, sample_time) AS epoch_start, avg(svm) AS svm
    FROM (FROM filtered UNION ALL BY NAME FROM samples)
    WHERE sample_time IS NOT NULL AND svm IS NOT NULL GROUP BY ALL
)
SELECT recording_id, e.setting, count(*) AS n_epochs, avg(e.svm) AS mean_svm,
       avg(e.svm - unfiltered.svm) AS mean_change,
       max(abs(e.svm - unfiltered.svm)) AS max_abs_change
FROM epochs e JOIN epochs unfiltered USING (recording_id, epoch_start)
WHERE unfiltered.setting = 'off' GROUP BY ALL
