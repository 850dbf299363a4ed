WITH ${logger_days},
labelled AS (
    SELECT recording_id, day, unnest(['W', '2W-WED']) AS binsize,
           unnest(
               [day + (7 - isodow(day))::INT, wednesday + 14 * ceil((day - wednesday) / 14)::INT]
           ) AS label
    FROM (SELECT *, first_day + ((10 - isodow(first_day)) % 7)::INT AS wednesday FROM days)
),
${calendar_epochs}
SELECT * FROM epochs
