-- uses: page_records
-- The first record of each id that the store lacks, with its page.
SELECT *
FROM page_records ANTI JOIN occurrences USING (occurrence_id)
WHERE occurrence_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY occurrence_id ORDER BY fetched_at, page_id, position) = 1
