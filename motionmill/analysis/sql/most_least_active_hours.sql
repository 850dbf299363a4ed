WITH ${logger_epochs},
average_day AS (
    SELECT recording_id, list(svm ORDER BY h) AS day
    FROM (SELECT recording_id, hour(epoch_start) AS h, avg(svm) AS svm FROM hours GROUP BY ALL)
    GROUP BY ALL HAVING count(*) = 24
),
spans AS (
    SELECT recording_id, h, list_avg((day || day)[h + 1:h + 10]) AS ten,
           list_avg((day || day)[h + 1:h + 5]) AS five,
           max(ten) OVER (PARTITION BY recording_id) AS m10,
           min(five) OVER (PARTITION BY recording_id) AS l5
    FROM (SELECT *, unnest(range(24))::INT AS h FROM average_day)
)
SELECT recording_id, m10, min(h) FILTER (ten >= m10 - 1e-12) AS m10_start,
       l5, min(h) FILTER (five <= l5 + 1e-12) AS l5_start,
       (m10 - l5) / nullif(m10 + l5, 0) AS relative_amplitude
FROM spans GROUP BY ALL
