WITH ${logger_epochs},
days AS (
    SELECT recording_id, coalesce(cohort, 'unknown') AS cohort, epoch_start::DATE AS day,
           avg(svm) AS value
    FROM epochs LEFT JOIN recordings USING (recording_id)
    GROUP BY ALL HAVING count(*) >= 320
),
centred AS (
    SELECT *, avg(value) OVER own AS own_mean, count(*) OVER own AS own_days,
           avg(value) OVER (PARTITION BY cohort) AS overall
    FROM days WINDOW own AS (PARTITION BY recording_id)
),
parts AS (
    SELECT cohort, count(DISTINCT recording_id) AS k, count(*) AS n,
           sum((value - own_mean) ** 2) / (n - k) AS var_within,
           sum((own_mean - overall) ** 2) / (k - 1) AS b,
           greatest(0, (b - var_within) / ((n - sum(own_days) / n) / (k - 1))) AS var_between
    FROM centred GROUP BY cohort HAVING n > k AND k > 1
)
SELECT cohort, k AS n_recordings, n AS n_days, var_within, var_between,
       if(var_between >= 1e-12, var_between / (var_between + var_within), NULL) AS icc,
       if(var_between >= 1e-12, 4 * var_within / var_between, NULL) AS days_needed
FROM parts
