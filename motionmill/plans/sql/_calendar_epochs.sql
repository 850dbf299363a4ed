-- From `labelled` (recording_id, day, binsize, label): the means of each label's samples.
epochs AS (
    SELECT l.recording_id, binsize, label::TIMESTAMP AS epoch_label,
           avg(ax) AS ax, avg(ay) AS ay, avg(az) AS az, avg(svm) AS svm
    FROM labelled l LEFT JOIN samples s
      ON s.recording_id = l.recording_id AND s.sample_time::DATE = l.day
    GROUP BY ALL
)
