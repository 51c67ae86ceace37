-- uses: valid_records, silver_build
-- Rows per year before and after 2026 is admitted, and whether the year's rows changed.
WITH earlier AS (
    SELECT occurrence_id, max(year) AS year, true AS was_there
    FROM valid_records
    WHERE message_id IS NULL AND year <= 2025
    GROUP BY occurrence_id
)
SELECT year, count(was_there) AS rows_before, count(species) AS rows_after,
       bool_or(was_there IS NULL OR species IS NULL) AS rewritten
FROM earlier FULL JOIN silver_build USING (occurrence_id, year)
GROUP BY year
