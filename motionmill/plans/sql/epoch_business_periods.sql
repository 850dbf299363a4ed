WITH ${logger_days},
labelled AS (
    SELECT recording_id, day, unnest(['B', 'SMS', 'QE-JAN']) AS binsize,
           unnest([
               day - greatest(isodow(day) - 5, 0)::INT,
               make_date(year(day), month(day), if(dayofmonth(day) < 15, 1, 15)),
               last_day(date_trunc('month', day) + to_months((13 - month(day))::INT % 3))
           ]) AS label
    FROM days
),
${calendar_epochs}
SELECT * FROM epochs
