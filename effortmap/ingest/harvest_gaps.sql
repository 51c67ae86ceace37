-- uses: page_requests
-- The runs of offsets that no good page covers, found by listing every single offset.
WITH uncovered AS (
    SELECT harvest_id, unnest(range(max(page_offset + page_limit))) AS spot
    FROM page_requests GROUP BY harvest_id
    EXCEPT
    SELECT harvest_id, unnest(range(page_offset, page_offset + page_limit))
    FROM page_requests WHERE good
), runs AS (
    SELECT *, spot - row_number() OVER (PARTITION BY harvest_id ORDER BY spot) AS run FROM uncovered
)
SELECT runs.harvest_id, min(spot) AS gap_start, max(spot) + 1 AS gap_end,
       count(page_id) AS failed_requests
FROM runs
LEFT JOIN page_requests AS p ON p.harvest_id = runs.harvest_id AND page_offset = spot AND NOT good
GROUP BY runs.harvest_id, run
