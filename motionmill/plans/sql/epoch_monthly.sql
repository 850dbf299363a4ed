WITH ${logger_days},
labelled AS (
    SELECT recording_id, day, unnest(['ME', 'QE', 'YE', 'MS', 'QS', '2ME', '2MS']) AS binsize,
           unnest([
               last_day(day),
               last_day(date_trunc('quarter', day) + INTERVAL 2 MONTH),
               make_date(year(day), 12, 31),
               date_trunc('month', day),
               date_trunc('quarter', day),
               last_day(date_trunc('month', day) + odd_month),
               date_trunc('month', day) - odd_month
           ]) AS label
    FROM (SELECT *, to_months(date_diff('month', first_day, day)::INT % 2) AS odd_month FROM days)
),
${calendar_epochs}
SELECT * FROM epochs
