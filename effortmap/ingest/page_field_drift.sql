-- uses: page_records
-- The fields and JSON types of the records on good pages.
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       field IN ('occurrenceID', 'species', 'genus', 'family', 'order', 'class', 'kingdom',
                 'decimalLatitude', 'decimalLongitude', 'countryCode', 'stateProvince', 'eventDate',
                 'year', 'month', 'day', 'recordedBy', 'institutionCode', 'basisOfRecord',
                 'occurrenceStatus') AS kept
FROM (SELECT fetched_at, field, json_type(record, '/' || field) AS kind
      FROM (SELECT fetched_at, record, unnest(json_keys(record)) AS field FROM page_records))
GROUP BY 1, 2
