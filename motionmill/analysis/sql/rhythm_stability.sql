WITH ${logger_epochs},
compared AS (
    SELECT *,
           avg(svm) OVER (PARTITION BY recording_id, hour(epoch_start))
           - avg(svm) OVER (PARTITION BY recording_id) AS usual,
           if(
               lag(epoch_start) OVER in_time = epoch_start - INTERVAL 1 HOUR,
               svm - lag(svm) OVER in_time, NULL
           ) AS jump
    FROM hours WINDOW in_time AS (PARTITION BY recording_id ORDER BY epoch_start)
)
SELECT recording_id, count(*) AS n_hours,
       if(max(svm) > min(svm), avg(usual * usual) / var_pop(svm), NULL) AS interdaily_stability,
       if(max(svm) > min(svm), avg(jump * jump) / var_pop(svm), NULL) AS intradaily_variability
FROM compared GROUP BY ALL HAVING count(*) >= 48
