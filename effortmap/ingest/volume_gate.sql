-- Whether the store holds enough distinct ids.
SELECT count(DISTINCT occurrence_id) AS stored_records, CAST(90000 AS BIGINT) AS threshold,
       stored_records >= threshold AS passed, if(passed, 'bronze', 'load') AS next_step
FROM occurrences
