-- The distinct requests with their defaults, their width in microseconds, and their status.
asked AS (
    SELECT DISTINCT request_id, recording_id, coalesce(binsize, '3T') AS size,
           coalesce(apply_filter, true) AS use_filter, coalesce(sample_rate, 100) AS rate,
           coalesce(low_cutoff, 0.5) AS low, coalesce(high_cutoff, 20) AS high
    FROM run_requests
),
widths AS (
    SELECT size, sum(
        try_cast(if(number = '', '1', number) AS DECIMAL(25, 13))
        * CASE WHEN unit = 'D' THEN 86400000 WHEN unit IN ('H', 'h') THEN 3600000
               WHEN unit IN ('T', 'min') THEN 60000
               WHEN unit IN ('S', 's') THEN 1000 ELSE 1 END * 1000
    ) AS micros
    FROM (
        SELECT size, unnest(regexp_extract_all(size, '([\d.]*)(min|ms|[DHhTSsL])', 1)) AS number,
               unnest(regexp_extract_all(size, '([\d.]*)(min|ms|[DHhTSsL])', 2)) AS unit
        FROM (SELECT DISTINCT size FROM asked)
        WHERE regexp_full_match(size, '((\d+\.?\d*|\.\d+)?(min|ms|[DHhTSsL]))+')
    )
    GROUP BY size HAVING micros > 0 AND micros = floor(micros)
),
checked AS (
    SELECT *, try_cast(micros AS BIGINT) AS width,
           CASE WHEN recording_id NOT IN (SELECT recording_id FROM accel_samples) THEN 'no_source'
                WHEN size = '' THEN 'empty_binsize'
                WHEN NOT (isfinite(rate) AND rate > 0) THEN 'bad_rate'
                WHEN NOT (isfinite(low) AND low > 0) THEN 'bad_low'
                WHEN NOT (isfinite(high) AND high > 0) THEN 'bad_high'
                WHEN low >= high THEN 'low_not_below_high'
                WHEN high >= rate / 2 THEN 'high_not_below_nyquist'
                WHEN width IS NULL THEN 'not_fixed_width'
                ELSE 'ok' END AS status
    FROM asked LEFT JOIN widths USING (size)
)
