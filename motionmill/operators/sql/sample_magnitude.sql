WITH source AS (FROM logger_samples),
${samples}
SELECT recording_id, sample_idx, sample_time, ax, ay, az,
       if(isfinite(temperature), temperature, NULL) AS temperature,
       if(isfinite(lux), lux, NULL) AS lux, svm
FROM samples
