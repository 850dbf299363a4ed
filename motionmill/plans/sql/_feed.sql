-- The distinct samples of the live feed, with their `delay` in microseconds.
source AS (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(sample_time) AS delay FROM feed_samples
),
${samples}
