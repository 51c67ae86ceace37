-- uses: degree_cells
-- The Gi* score of each sampled one-degree cell.
WITH cells AS (
    SELECT *, count(*) OVER () AS n, avg(ln(observations)) OVER () AS m,
           stddev_pop(ln(observations)) OVER () AS s,
           min(observations) OVER () < max(observations) OVER () AS uneven
    FROM degree_cells
)
SELECT a.lat_bin, a.lon_bin, a.observations, CAST(count(*) AS INTEGER) AS neighbourhood_cells,
       CAST(sum(b.observations) AS BIGINT) AS neighbourhood_observations,
       CASE WHEN uneven AND count(*) < n
            THEN (sum(ln(b.observations)) - count(*) * m)
                 / (s * sqrt(count(*) * (n - count(*)) / (n - 1))) END AS hotspot_z
FROM cells AS a
JOIN degree_cells AS b
  ON b.lat_bin BETWEEN a.lat_bin - 1 AND a.lat_bin + 1 AND abs(a.lon_bin - b.lon_bin) IN (0, 1, 359)
GROUP BY a.lat_bin, a.lon_bin, a.observations, n, m, s, uneven
