-- uses: valid_records
-- The clean rows: the newest valid row of each id.
SELECT * EXCLUDE (ingested_at, message_id, taxon_key, class_key, has_geospatial_issue,
                  last_interpreted, received_at)
FROM valid_records
WHERE message_id IS NULL
QUALIFY row_number() OVER (PARTITION BY occurrence_id
                           ORDER BY (year, month, ingested_at) DESC) = 1
