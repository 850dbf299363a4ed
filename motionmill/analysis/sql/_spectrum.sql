-- The `power` at k cycles per block of 256 fast samples, by the definition of the transform.
source AS (FROM accel_samples),
${samples},
${segments},
${rates},
blocks AS (
    SELECT recording_id, min(sample_idx) AS first_idx, arg_min(sample_time, i) AS start_time,
           list(m ORDER BY i) AS ms, avg(m) AS mean, max(m) - min(m) >= 1e-9 AS moves
    FROM (
        SELECT *, row_number() OVER segment - 1 AS i
        FROM segments WINDOW segment AS (PARTITION BY recording_id, segment_no ORDER BY sample_idx)
    )
    GROUP BY recording_id, segment_no, i // 256 HAVING count(*) = 256
),
spectrum AS (
    SELECT recording_id, first_idx, start_time, moves, k * rate / 256 AS hz,
           pow(sum((m - mean) * cos(pi() * k * i / 128)), 2)
           + pow(sum((m - mean) * sin(pi() * k * i / 128)), 2) AS power
    FROM (
        SELECT *, unnest(range(1, 129)) AS k
        FROM (SELECT * EXCLUDE (ms), unnest(ms) AS m, unnest(range(256)) AS i FROM blocks)
    )
    JOIN rates USING (recording_id)
    GROUP BY ALL
)
