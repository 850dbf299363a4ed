WITH ${winning_revisions},
source AS (FROM accel_samples UNION ALL BY NAME FROM winners WHERE NOT is_deleted),
${samples},
earlier AS (SELECT *, true AS existed FROM samples WHERE revision_id IS NULL),
later AS (FROM samples WHERE revision_id IS NOT NULL)
SELECT recording_id, sample_idx, w.revision_id,
       if(
           existed, if(w.is_deleted, 'deleted', 'updated'), if(w.is_deleted, 'ignored', 'inserted')
       ) AS outcome,
       earlier.sample_time AS old_time, later.sample_time AS new_time,
       earlier.svm AS old_svm, later.svm AS new_svm
FROM winners w
LEFT JOIN earlier USING (recording_id, sample_idx)
LEFT JOIN later USING (recording_id, sample_idx)
