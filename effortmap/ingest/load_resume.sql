-- uses: page_records
-- What a load up to offset 100 inserts, and then a second one from offset 60.
SELECT occurrence_id, run, page_id, species
FROM page_records
JOIN (VALUES (1, 0, 100), (2, 60, 100000)) AS runs(run, resume_from, total)
  ON page_offset >= resume_from AND page_offset < total
ANTI JOIN occurrences USING (occurrence_id)
WHERE occurrence_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY occurrence_id
                           ORDER BY run, fetched_at, page_id, position) = 1
