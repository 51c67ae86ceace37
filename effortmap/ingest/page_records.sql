-- uses: page_requests
-- Every element of a good page's results, with its typed record columns.
WITH elements AS (
    SELECT * EXCLUDE (records), unnest(records) AS record,
           generate_subscripts(records, 1) AS position
    FROM page_requests
), fields AS (
    SELECT *, record -> 'decimalLatitude' AS latitude, record -> 'decimalLongitude' AS longitude,
           record -> 'year' AS year, record -> 'month' AS month, record -> 'day' AS day
    FROM elements
)
SELECT * EXCLUDE (latitude, longitude, year, month, day),
       record ->> 'occurrenceID' AS occurrence_id,
       record ->> 'species' AS species,
       record ->> 'genus' AS genus,
       record ->> 'family' AS family,
       record ->> 'order' AS taxon_order,
       record ->> 'class' AS taxon_class,
       record ->> 'kingdom' AS kingdom,
       record ->> 'countryCode' AS country_code,
       record ->> 'stateProvince' AS state_province,
       record ->> 'eventDate' AS event_date,
       record ->> 'recordedBy' AS recorded_by,
       record ->> 'institutionCode' AS institution_code,
       record ->> 'basisOfRecord' AS basis_of_record,
       record ->> 'occurrenceStatus' AS occurrence_status,
       try_cast(regexp_extract(COLUMNS(['latitude', 'longitude']) ->> '$', '^ *[-+.0-9eE]+ *$')
                AS DOUBLE) AS '\0',
       CASE WHEN COLUMNS(['year', 'month', 'day']) SIMILAR TO '[-+.0-9eE]+|" *[-+]?[0-9]+ *"'
            THEN try_cast(trunc(CAST(COLUMNS(['year', 'month', 'day']) ->> '$' AS DOUBLE))
                          AS INTEGER)
       END AS '\0'
FROM fields
