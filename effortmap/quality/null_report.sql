-- uses: record_fields
-- Null and blank values per publisher and record column.
SELECT coalesce(publisher, 'UNKNOWN') AS institution_code, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL OR column_name IN ('latitude', 'longitude')
                                         AND value LIKE '%nan') AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       (row_count - null_count - blank_count) / row_count AS filled_share
FROM record_fields
GROUP BY 1, 2
