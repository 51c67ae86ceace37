-- uses: degree_cells
-- The categories that each one-degree cell gets under the 25 placements of the five-degree grid.
WITH placed AS (
    SELECT *, floor((lat_bin - dy) / 5) AS y, (floor((lon_bin - dx) / 5) + 72) % 72 AS x
    FROM (SELECT *, unnest(range(5)) AS dx
          FROM (SELECT *, unnest(range(5)) AS dy FROM degree_cells))
), blocks AS (
    SELECT dy, dx, y, x,
           (n > quantile_cont(n, 0.25) OVER grid)::INT + (n > quantile_cont(n, 0.5) OVER grid)::INT
               + (n > quantile_cont(n, 0.75) OVER grid)::INT AS quarter
    FROM (SELECT dy, dx, y, x, sum(observations) AS n FROM placed GROUP BY ALL)
    WINDOW grid AS (PARTITION BY dy, dx)
), judged AS (
    SELECT *, arg_min(quarter, dy + dx) OVER (PARTITION BY lat_bin, lon_bin) AS unshifted
    FROM placed JOIN blocks USING (dy, dx, y, x)
)
SELECT lat_bin, lon_bin, observations,
       ['Severely undersampled', 'Moderately undersampled', 'Near average', 'Oversampled']
           [1 + unshifted] AS bias_category,
       avg((quarter = unshifted)::INT) AS agreement, avg((quarter < 2)::INT) AS undersampled_share
FROM judged
GROUP BY lat_bin, lon_bin, observations, unshifted
