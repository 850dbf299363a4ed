WITH ${logger_epochs},
points AS (
    SELECT recording_id, ln((floor(40 * svm) + 0.5) / 40) AS x, ln(3 * count(*)) AS y, count(*) AS n
    FROM epochs GROUP BY ALL
)
SELECT recording_id, sum(n)::BIGINT AS n_epochs, count(*) AS n_levels,
       regr_slope(y, x) AS gradient, regr_intercept(y, x) AS intercept
FROM points GROUP BY ALL HAVING count(*) >= 3
