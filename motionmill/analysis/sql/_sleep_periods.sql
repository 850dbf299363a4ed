-- The longest chain of quiet blocks in each night of the logger recordings, as `periods`.
source AS (FROM logger_samples),
${samples},
tilts AS (
    SELECT recording_id, time_bucket(INTERVAL 3 MINUTE, sample_time) AS start,
           degrees(atan2(avg(az), sqrt(pow(avg(ax), 2) + pow(avg(ay), 2)))) AS tilt
    FROM usable GROUP BY ALL
),
quiet AS (
    FROM tilts WINDOW in_time AS (PARTITION BY recording_id ORDER BY start)
    QUALIFY lag(start) OVER in_time = start - INTERVAL 3 MINUTE
        AND abs(tilt - lag(tilt) OVER in_time) < 5
),
blocks AS (
    SELECT recording_id, min(start) AS opening, max(start) + INTERVAL 3 MINUTE AS closing,
           3 * count(*) AS minutes,
           opening - INTERVAL 60 MINUTE > lag(closing) OVER (
               PARTITION BY recording_id ORDER BY opening
           ) AS opens
    FROM (
        SELECT *,
               epoch(start) / 180 - row_number() OVER (
                   PARTITION BY recording_id ORDER BY start
               ) AS island
        FROM quiet
    )
    GROUP BY recording_id, island HAVING count(*) >= 5
),
chains AS (
    SELECT recording_id, (min(opening) - INTERVAL 12 HOUR)::DATE AS night_date,
           min(opening) AS start_time,
           max(closing) AS end_time, count(*) AS n_blocks, sum(minutes)::BIGINT AS quiet_minutes
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY recording_id ORDER BY opening) AS chain
        FROM blocks
    )
    GROUP BY recording_id, chain
),
periods AS (
    FROM chains
    QUALIFY row_number() OVER (
        PARTITION BY recording_id, night_date ORDER BY end_time - start_time DESC, start_time) = 1
)
