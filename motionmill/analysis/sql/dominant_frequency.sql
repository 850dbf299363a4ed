WITH ${spectrum},
peaks AS (
    SELECT *, power / sum(power) OVER block AS share
    FROM spectrum WINDOW block AS (PARTITION BY recording_id, first_idx)
    QUALIFY power >= (1 - 1e-9) * max(power) OVER block
)
SELECT recording_id, first_idx, start_time, min(hz) FILTER (moves) AS peak_hz,
       arg_min(share, hz) FILTER (moves) AS peak_share
FROM peaks GROUP BY ALL
