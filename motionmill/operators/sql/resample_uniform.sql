WITH source AS (FROM accel_samples),
${samples},
points AS (
    SELECT recording_id, epoch_us(sample_time) AS t, avg(ax) AS ax, avg(ay) AS ay, avg(az) AS az
    FROM usable GROUP BY ALL
),
ticks AS (
    SELECT *,
           unnest(
               range(t + (10000 - t % 10000) % 10000, if(b.t - t <= 1000000, b.t, t + 1), 10000)
           ) AS tick
    FROM (SELECT *, lead(points) OVER (PARTITION BY recording_id ORDER BY t) AS b FROM points)
)
SELECT recording_id, make_timestamp(tick) AS grid_time,
       if(tick = t, ax, ax + (b.ax - ax) * (tick - t) / (b.t - t)) AS ax,
       if(tick = t, ay, ay + (b.ay - ay) * (tick - t) / (b.t - t)) AS ay,
       if(tick = t, az, az + (b.az - az) * (tick - t) / (b.t - t)) AS az,
       tick != t AS interpolated
FROM ticks
