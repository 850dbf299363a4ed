WITH source AS (FROM logger_samples WHERE sample_time IS NOT NULL),
${samples},
zoned AS (
    SELECT *, timezone(zone, timezone('UTC', sample_time))::DATE::TIMESTAMP AS day,
           min(day) OVER (PARTITION BY recording_id, zone) AS first_day,
           timezone('UTC', timezone(zone, first_day)) AS origin
    FROM (SELECT *, unnest(['America/New_York', 'Australia/Adelaide']) AS zone FROM samples)
),
-- Hours are labelled in UTC, and days on the local calendar.
binned AS (
    SELECT *, '1H' AS binsize, INTERVAL 1 HOUR AS step,
           time_bucket(INTERVAL 1 HOUR, sample_time, origin) AS label
    FROM zoned
    UNION ALL
    SELECT *, '1D', INTERVAL 1 DAY, day FROM zoned
),
bins AS (
    SELECT *, if(binsize = '1H', label, timezone('UTC', timezone(zone, label))) AS start_utc,
           label + step AS next_label,
           if(binsize = '1H', next_label, timezone('UTC', timezone(zone, next_label))) AS end_utc,
           timezone(zone, timezone('UTC', start_utc)) AS start_local,
           date_diff('minute', start_utc, start_local) AS ahead
    FROM (
        SELECT recording_id, zone, binsize, step,
               unnest(generate_series(min(label), max(label), step)) AS label
        FROM binned GROUP BY recording_id, zone, binsize, step
    )
)
SELECT recording_id, zone, binsize, start_utc,
       printf('%s%+03d:%02d', start_local::TEXT, ahead // 60, abs(ahead) % 60) AS time_text,
       date_diff('minute', start_utc, end_utc)::INT AS bin_minutes,
       avg(ax) AS ax, avg(ay) AS ay, avg(az) AS az, avg(svm) AS svm
FROM bins LEFT JOIN binned USING (recording_id, zone, binsize, label)
GROUP BY ALL
