-- uses: record_fields
-- The values outside the controlled vocabularies.
SELECT column_name, value AS bad_value, count(*) AS row_count,
       count(DISTINCT publisher) AS institutions, min(id) AS example_id
FROM record_fields
WHERE column_name = 'occurrence_status' AND value NOT IN ('PRESENT', 'ABSENT')
   OR column_name = 'basis_of_record'
      AND value NOT IN ('HUMAN_OBSERVATION', 'MACHINE_OBSERVATION', 'PRESERVED_SPECIMEN',
                        'MATERIAL_SAMPLE', 'OCCURRENCE')
GROUP BY ALL
