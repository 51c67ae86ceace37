-- uses: silver_build
-- Runs and gaps in each cell's sampled months.
WITH months AS (
    SELECT *, number - row_number() OVER (PARTITION BY grid_cell ORDER BY number) AS run
    FROM (SELECT DISTINCT grid_cell, year * 12 + month AS number FROM silver_build)
), runs AS (
    SELECT grid_cell, min(number) AS opens, max(number) AS closes,
           min(number) - lag(max(number)) OVER (PARTITION BY grid_cell ORDER BY run) - 1 AS gap
    FROM months
    GROUP BY grid_cell, run
)
SELECT grid_cell, CAST(sum(closes - opens + 1) AS INTEGER) AS sampled_months,
       max(closes) - min(opens) + 1 AS span_months, max(closes - opens + 1) AS longest_run,
       coalesce(max(gap), 0) AS longest_gap, max(max(closes)) OVER () - max(closes) AS months_stale
FROM runs
GROUP BY grid_cell
