-- The exported clips with their times read by the format of each recording's first one.
readings AS (
    SELECT *,
           '([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?' AS clock,
           '\d{4}-\d\d-\d\d[ T]' || clock || '(Z|[+-]\d\d:\d\d)?' AS iso,
           CASE WHEN regexp_full_match(time_text, iso) THEN 'iso'
                WHEN regexp_full_match(time_text, '\d\d/\d\d/\d{4} ' || clock) THEN 'month_first'
                WHEN regexp_full_match(time_text, '\d+') THEN 'nanos' END AS shape,
           CASE shape
               WHEN 'iso' THEN try_cast(regexp_extract(time_text, '.{19}(\.\d{1,6})?') AS TIMESTAMP)
               WHEN 'month_first' THEN try_cast(regexp_replace(
                   time_text, '(..)/(..)/(....)(.{9}(\.\d{1,6})?).*', '\3-\1-\2\4') AS TIMESTAMP)
               WHEN 'nanos' THEN make_timestamp(try_cast(time_text AS BIGINT) // 1000)
           END AS read_time,
           if(read_time IS NULL, NULL, shape) AS own_format
    FROM export_samples
),
checked AS (
    SELECT *,
           first_value(own_format) OVER (
               PARTITION BY recording_id ORDER BY time_text IS NULL, sample_idx) AS time_format,
           CASE WHEN time_text IS NULL THEN 'missing' WHEN own_format = time_format THEN 'ok'
                ELSE 'bad' END AS status,
           if(status = 'ok', read_time, NULL) AS sample_time
    FROM readings
),
parsed AS (
    SELECT *, bool_and(status != 'bad') OVER (PARTITION BY recording_id) AS accepted FROM checked
)
