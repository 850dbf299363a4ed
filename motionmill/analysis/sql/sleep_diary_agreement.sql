WITH ${sleep_periods},
nights AS (
    SELECT *, (bed_time - INTERVAL 12 HOUR)::DATE AS night_date
    FROM sleep_diaries WHERE bed_time < wake_time
    QUALIFY row_number() OVER (
        PARTITION BY recording_id, night_date ORDER BY wake_time - bed_time DESC, bed_time) = 1
)
SELECT recording_id, night_date, bed_time, wake_time,
       epoch(start_time - bed_time) / 60 AS onset_error_minutes,
       epoch(end_time - wake_time) / 60 AS wake_error_minutes,
       if(start_time < wake_time AND bed_time < end_time,
          epoch(least(end_time, wake_time) - greatest(start_time, bed_time))
          / epoch(greatest(end_time, wake_time) - least(start_time, bed_time)), 0) AS overlap
FROM nights LEFT JOIN periods USING (recording_id, night_date)
