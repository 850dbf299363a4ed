WITH ${logger_epochs},
points AS (
    SELECT *, cos(2 * pi() * t / period_hours) AS c, sin(2 * pi() * t / period_hours) AS s
    FROM (
        SELECT *, unnest(range(20, 29))::INT AS period_hours
        FROM (
            SELECT recording_id, svm AS y,
                   (
                       epoch(epoch_start) - epoch(
                           min(epoch_start::DATE) OVER (PARTITION BY recording_id)
                       )
                   ) / 3600 AS t
            FROM hours
        )
    )
),
fits AS (
    SELECT recording_id, period_hours,
           var_pop(c) * var_pop(s) - pow(covar_pop(c, s), 2) AS determinant,
           (covar_pop(c, y) * var_pop(s) - covar_pop(s, y) * covar_pop(c, s)) / determinant AS a,
           (covar_pop(s, y) * var_pop(c) - covar_pop(c, y) * covar_pop(c, s)) / determinant AS b,
           avg(y) - a * avg(c) - b * avg(s) AS mesor
    FROM points GROUP BY recording_id, period_hours
    HAVING count(*) >= 48 AND max(y) > min(y) AND count(DISTINCT t % period_hours) >= 3
       AND a * a + b * b > 1e-24 * var_pop(y)
)
SELECT recording_id, period_hours, mesor, sqrt(a * a + b * b) AS amplitude,
       (atan2(b, a) / (2 * pi()) + 1) % 1 * period_hours AS peak_hour,
       1 - avg(pow(y - mesor - a * c - b * s, 2)) / var_pop(y) AS r_squared
FROM fits JOIN points USING (recording_id, period_hours) GROUP BY ALL
