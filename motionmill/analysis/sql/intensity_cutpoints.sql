WITH source AS (FROM accel_samples),
${samples},
seconds AS (
    SELECT recording_id, time_bucket(INTERVAL 1 SECOND, sample_time) AS epoch_start,
           floor(1000 * avg(svm))::BIGINT AS level,
           min(sample_time) AS first_time, max(sample_time) AS last_time
    FROM usable GROUP BY ALL
),
labels AS (
    SELECT *, lower(trim(activity, ' ')) AS name,
           CASE WHEN name IN ('sitting', 'standing', 'lying') THEN 0
                WHEN name IN ('walking', 'cycling', 'stairs') THEN 1
                WHEN name IN ('running', 'jumping') THEN 2 END AS grade
    FROM activity_labels
),
graded AS (
    SELECT s.recording_id, epoch_start, level, min(grade) AS grade
    FROM seconds s JOIN labels l
      ON l.recording_id = s.recording_id AND start_time <= first_time AND last_time < end_time
    GROUP BY ALL HAVING count(DISTINCT grade) = 1
),
cases AS (
    SELECT coalesce(wear_site, 'unknown') AS wear_site, min_grade, level,
           grade >= min_grade AS is_positive
    FROM graded LEFT JOIN recordings USING (recording_id), (VALUES (1), (2)) grades(min_grade)
),
cuts AS (
    SELECT wear_site, min_grade, cut_mg,
           count(*) FILTER (is_positive) AS n_positive,
           count(*) FILTER (NOT is_positive) AS n_negative,
           count(*) FILTER (is_positive AND level >= cut_mg) AS caught,
           count(*) FILTER (NOT is_positive AND level < cut_mg) AS cleared
    FROM cases
    JOIN (SELECT DISTINCT wear_site, min_grade, level AS cut_mg FROM cases)
        USING (wear_site, min_grade)
    GROUP BY ALL
),
areas AS (
    SELECT wear_site, min_grade, avg((sign(p.level - n.level) + 1) / 2) AS auc
    FROM cases p JOIN cases n USING (wear_site, min_grade)
    WHERE p.is_positive AND NOT n.is_positive GROUP BY ALL
)
SELECT wear_site, min_grade, n_positive, n_negative, cut_mg,
       caught / n_positive AS sensitivity, cleared / n_negative AS specificity, auc
FROM cuts JOIN areas USING (wear_site, min_grade)
QUALIFY row_number() OVER (
    PARTITION BY wear_site, min_grade
    ORDER BY caught * n_negative + cleared * n_positive DESC, cut_mg
) = 1
