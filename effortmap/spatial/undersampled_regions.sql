-- uses: degree_cells
-- The connected regions of cells with at most the median count.
WITH RECURSIVE thin AS (
    SELECT *, [lat_bin, lon_bin] AS cell
    FROM degree_cells
    QUALIFY observations <= quantile_cont(observations, 0.5) OVER ()
), links AS (
    SELECT a.cell AS origin, b.cell AS target, b.observations AS weight
    FROM thin AS a
    JOIN thin AS b ON b.lat_bin BETWEEN a.lat_bin - 1 AND a.lat_bin + 1
                  AND abs(a.lon_bin - b.lon_bin) IN (0, 1, 359)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.origin, links.target, links.weight
    FROM reachable JOIN links ON reachable.target = links.origin
)
SELECT lat_bin, lon_bin, observations, min(target)[1] AS region_lat_bin,
       min(target)[2] AS region_lon_bin, count(*) AS region_cells,
       CAST(sum(weight) AS BIGINT) AS region_observations
FROM thin JOIN reachable ON cell = origin
GROUP BY lat_bin, lon_bin, observations
