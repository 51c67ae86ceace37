-- uses: record_fields
-- The ids with several rows, and the columns that take more than one value.
SELECT id AS occurrence_id, row_count, versions, first_ingested, last_ingested,
       coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (kinds > 1), '')
           AS changed_columns
FROM (SELECT id, column_name, place, count(*) AS row_count, count(DISTINCT [value]) AS kinds,
             count(DISTINCT ingested_at) AS versions,
             min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
      FROM record_fields
      GROUP BY ALL)
WHERE row_count > 1
GROUP BY id, row_count, versions, first_ingested, last_ingested
