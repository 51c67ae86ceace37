-- A new period at every 95,000 records, and for an instant that would lift one over 100,000.
WITH instants AS (
    SELECT last_interpreted, count(*) AS batches,
           count(*) FILTER (record_count IS NULL OR record_count < 0) AS uncounted,
           sum(greatest(record_count, 0)) AS records
    FROM (SELECT DISTINCT * FROM source_batches)
    GROUP BY last_interpreted
), periods AS (
    SELECT min(last_interpreted) AS opens, sum(batches)::BIGINT AS batches,
           sum(uncounted)::BIGINT AS uncounted, sum(records)::BIGINT AS total
    FROM (SELECT *, sum(records) OVER (ORDER BY last_interpreted) - records AS earlier FROM instants)
    GROUP BY earlier // 95000, earlier % 95000 + records > 100000
)
SELECT nullif(opens, min(opens) OVER ()) AS modified_from,
       lead(opens) OVER (ORDER BY opens) AS modified_before,
       batches, uncounted, total AS records, greatest(total - 100000, 0) AS out_of_reach
FROM periods
