-- From `source`: its rows with null for non-finite axes, the vector's length m, and svm.
samples AS (
    SELECT *, sqrt(ax * ax + ay * ay + az * az) AS m, if(m < 1, 0, m - 1) AS svm
    FROM (
        SELECT * REPLACE (
            if(isfinite(ax), ax, NULL) AS ax,
            if(isfinite(ay), ay, NULL) AS ay,
            if(isfinite(az), az, NULL) AS az
        )
        FROM source
    )
),
usable AS (FROM samples WHERE sample_time IS NOT NULL AND svm IS NOT NULL)
