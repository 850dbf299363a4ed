-- The non-blank `lines` of the raw files, split and checked, and the well-formed files as `source`.
fields AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda f:
        if(
            trim(f, ' ') IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL,
            trim(f, ' ')
        )
    ) AS f
    FROM (
        SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY line_no) AS file_line
        FROM csv_lines
    )
    WHERE trim(line_text, ' ') != ''
),
lines AS (
    SELECT recording_id, file_line, line_text,
           row_number() OVER (PARTITION BY recording_id ORDER BY line_no) - 1 AS sample_idx,
           f[1] AS time_text,
           if(regexp_full_match(f[1], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'),
              try_cast(f[1][:26] AS TIMESTAMP), NULL) AS sample_time,
           try_cast(f[2] AS DOUBLE) AS ax, try_cast(f[3] AS DOUBLE) AS ay,
           try_cast(f[4] AS DOUBLE) AS az,
           CASE WHEN len(f) > 4 THEN 'extra_fields'
                WHEN list_bool_or(list_transform(f[2:4], lambda v:
                    NOT regexp_full_match(
                        v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                    ))) THEN 'bad_axis'
                WHEN time_text IS NOT NULL AND sample_time IS NULL THEN 'bad_time' END AS reason
    FROM fields
),
source AS (FROM lines QUALIFY count(reason) OVER (PARTITION BY recording_id) = 0)
