-- Each id's versions that differ from the one before, with the time of the next such version.
WITH versions AS (
    SELECT * EXCLUDE (message_id, taxon_key, class_key, has_geospatial_issue, received_at)
    FROM (SELECT * RENAME (ingested_at AS valid_from) FROM occurrences
          UNION ALL BY NAME
          SELECT * RENAME (last_interpreted AS valid_from) FROM occurrence_feed)
    QUALIFY row_number() OVER (PARTITION BY occurrence_id, valid_from
                               ORDER BY message_id DESC NULLS FIRST) = 1
), changes AS (
    SELECT * EXCLUDE (record)
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (valid_from))) AS record FROM versions)
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY occurrence_id ORDER BY valid_from)
)
SELECT *, CAST(row_number() OVER in_time AS INTEGER) AS version,
       lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY occurrence_id ORDER BY valid_from)
