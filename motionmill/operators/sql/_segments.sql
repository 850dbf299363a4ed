-- From `usable`: its rows with the number of their unbroken segment.
segments AS (
    SELECT *, sum(opens) OVER (PARTITION BY recording_id ORDER BY sample_idx)::BIGINT AS segment_no
    FROM (
        SELECT *, epoch_us(sample_time) - lag(epoch_us(sample_time)) OVER written AS step,
               if(step BETWEEN 0 AND 1000000, 0, 1) AS opens
        FROM usable WINDOW written AS (PARTITION BY recording_id ORDER BY sample_idx)
    )
)
