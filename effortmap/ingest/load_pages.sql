-- uses: inserted_records
-- The record columns of what one load of all pages inserts.
SELECT * EXCLUDE (page_id, harvest_id, page_offset, page_limit, http_status, fetched_at, good,
                  record, position)
FROM inserted_records
