-- Every `day` from each logger recording's `first_day` to its last.
source AS (FROM logger_samples),
${samples},
days AS (
    SELECT recording_id, min(sample_time::DATE) AS first_day,
           unnest(
               generate_series(min(sample_time::DATE), max(sample_time::DATE), INTERVAL 1 DAY)
           )::DATE AS day
    FROM samples GROUP BY recording_id
)
