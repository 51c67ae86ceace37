-- uses: load_pages, inserted_records
-- What one load of all pages inserts, with the page of each record.
SELECT load_pages.*, page_id FROM load_pages JOIN inserted_records USING (occurrence_id)
