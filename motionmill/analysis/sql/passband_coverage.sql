WITH ${spectrum}
SELECT recording_id, count(DISTINCT first_idx) AS n_blocks,
       sum(if(hz < 0.5, power, 0)) / sum(power) FILTER (moves) AS share_below,
       sum(if(hz BETWEEN 0.5 AND 20, power, 0)) / sum(power) FILTER (moves) AS share_within,
       sum(if(hz > 20, power, 0)) / sum(power) FILTER (moves) AS share_above
FROM spectrum GROUP BY ALL
