-- uses: degree_cells
-- Moran's I of the log counts of sampled one-degree cells, by their distance in cells.
WITH cells AS (
    SELECT *, ln(observations) - avg(ln(observations)) OVER () AS deviation,
           if(min(observations) OVER () < max(observations) OVER (),
              var_pop(ln(observations)) OVER (), NULL) AS variance
    FROM degree_cells
), pairs AS (
    SELECT abs(a.lon_bin - b.lon_bin) AS apart,
           round(sqrt(pow(a.lat_bin - b.lat_bin, 2) + pow(least(apart, 360 - apart), 2)))::INT
               AS distance,
           a.deviation * b.deviation / a.variance AS product
    FROM cells AS a JOIN cells AS b ON b.lat_bin BETWEEN a.lat_bin AND a.lat_bin + 10
    WHERE (a.lat_bin, a.lon_bin) < (b.lat_bin, b.lon_bin)
)
SELECT distance, count(*) AS cell_pairs, avg(product) AS morans_i
FROM pairs
WHERE distance <= 10
GROUP BY distance
