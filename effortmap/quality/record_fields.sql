-- One row per raw row and record column, with the value as text and the column's place.
SELECT id, publisher, ingested_at, column_name, value, list_position(names, column_name) AS place
FROM (SELECT occurrence_id AS id, institution_code AS publisher, ingested_at,
             json_keys(to_json(o)) AS names,
             CAST(COLUMNS(* EXCLUDE (ingested_at)) AS VARCHAR)
      FROM (SELECT * REPLACE (if(latitude = 0, 0, latitude) AS latitude,
                              if(longitude = 0, 0, longitude) AS longitude)
            FROM occurrences) AS o)
UNPIVOT INCLUDE NULLS
    (value FOR column_name IN (COLUMNS(* EXCLUDE (id, publisher, ingested_at, names))))
