-- uses: valid_messages
-- Each cell's punctual messages, cut wherever more than 24 hours pass.
WITH gaps AS (
    SELECT grid_cell, species, last_interpreted AS seen_at,
           epoch_us(seen_at) - lag(epoch_us(seen_at)) OVER (PARTITION BY grid_cell ORDER BY seen_at)
               AS gap
    FROM valid_messages
    WHERE NOT is_late
), numbered AS (
    SELECT *, count(*) FILTER (gap > 24 * 3600e6) OVER (PARTITION BY grid_cell ORDER BY seen_at)
                  AS burst
    FROM gaps
)
SELECT grid_cell, min(seen_at) AS session_start, max(seen_at) AS session_end, count(*) AS messages,
       count(DISTINCT species) AS unique_species
FROM numbered
GROUP BY grid_cell, burst
