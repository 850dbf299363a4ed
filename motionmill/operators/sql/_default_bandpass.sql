-- From `samples`: the rows as `filtered` at the default settings.
signals AS (
    SELECT *, recording_id AS run, 100e0 AS rate, 5e-1 AS low, 20e0 AS high, 4 AS n FROM samples
),
${bandpass}
