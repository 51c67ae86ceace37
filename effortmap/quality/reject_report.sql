-- The fate of every raw row, counted per publisher.
WITH filtered AS (
    SELECT *, CASE WHEN latitude IS NULL OR NOT abs(latitude) < 1e9 THEN 'no_latitude'
                   WHEN longitude IS NULL OR NOT abs(longitude) < 1e9 THEN 'no_longitude'
                   WHEN species IS NULL THEN 'no_species'
                   WHEN year IS NULL THEN 'no_year'
                   WHEN year NOT BETWEEN 1900 AND 2026 THEN 'bad_year'
                   WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'bad_month' END AS failure
    FROM occurrences
), judged AS (
    SELECT coalesce(institution_code, 'UNKNOWN') AS institution_code,
           coalesce(failure, if(row_number() OVER newest = 1, 'kept', 'duplicate')) AS outcome
    FROM filtered
    WINDOW newest AS (PARTITION BY occurrence_id, failure ORDER BY (year, month, ingested_at) DESC)
)
SELECT institution_code, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY institution_code) AS share
FROM judged
GROUP BY institution_code, outcome
