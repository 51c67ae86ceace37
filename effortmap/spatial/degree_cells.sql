-- uses: silver_build
-- The clean rows per one-degree cell.
SELECT CAST(floor(latitude) AS INTEGER) AS lat_bin, CAST(floor(longitude) AS INTEGER) AS lon_bin,
       count(*) AS observations
FROM silver_build
WHERE floor(latitude) BETWEEN -90 AND 89 AND floor(longitude) BETWEEN -180 AND 179
GROUP BY 1, 2
