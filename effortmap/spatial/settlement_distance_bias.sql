-- uses: silver_build
-- Each cell's distances to the nearest settlement, by the haversine formula over all of them.
WITH places AS (
    SELECT grid_cell, radians(latitude) AS phi, radians(longitude) AS lam, count(*) AS n
    FROM silver_build
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
), distances AS (
    SELECT grid_cell, n,
           (SELECT 2 * 6371 * asin(sqrt(min(
                       pow(sin((radians(latitude) - phi) / 2), 2)
                       + cos(radians(latitude)) * cos(phi)
                         * pow(sin((radians(longitude) - lam) / 2), 2))))
            FROM settlements
            WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) AS km
    FROM places
)
SELECT grid_cell, CAST(sum(n) AS BIGINT) AS observations, sum(n * km) / sum(n) AS mean_km,
       max(km) AS max_km, CAST(sum(if(km <= 10, n, 0)) AS BIGINT) AS within_10_km
FROM distances
GROUP BY grid_cell
