-- uses: page_requests, page_records, inserted_records
-- Records inserted, skipped and failed per harvest.
WITH lost AS (
    SELECT harvest_id, max(page_limit) AS asked
    FROM page_requests
    GROUP BY harvest_id, page_offset
    HAVING NOT bool_or(good)
)
SELECT harvest_id, requests,
       coalesce(new_ids, 0) AS inserted,
       coalesce(with_id, 0) - inserted AS skipped,
       coalesce(elements - with_id, 0) AS failed_records,
       coalesce(offsets, 0) AS lost_pages,
       CAST(failed_records + coalesce(asked, 0) AS BIGINT) AS failed
FROM (SELECT harvest_id, count(*) AS requests FROM page_requests GROUP BY ALL)
LEFT JOIN (SELECT harvest_id, count(*) AS new_ids FROM inserted_records GROUP BY ALL)
    USING (harvest_id)
LEFT JOIN (SELECT harvest_id, count(*) AS elements, count(occurrence_id) AS with_id
           FROM page_records GROUP BY ALL) USING (harvest_id)
LEFT JOIN (SELECT harvest_id, count(*) AS offsets, sum(asked) AS asked FROM lost GROUP BY ALL)
    USING (harvest_id)
