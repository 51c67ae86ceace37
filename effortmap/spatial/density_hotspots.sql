-- uses: silver_build
-- DBSCAN on the 0.01-degree sites, with a radius of 5 sites and 20 rows for a core.
WITH RECURSIVE sites AS (
    SELECT floor(latitude * 100)::BIGINT AS y, floor(longitude * 100)::BIGINT AS x, count(*) AS n
    FROM silver_build
    GROUP BY y, x
), near AS (
    SELECT [a.y, a.x] AS origin, [b.y, b.x] AS target, b.n
    FROM sites AS a JOIN sites AS b ON b.y BETWEEN a.y - 5 AND a.y + 5
    WHERE pow(a.y - b.y, 2) + pow(a.x - b.x, 2) <= 25
), cores AS (
    SELECT origin AS site FROM near GROUP BY origin HAVING sum(n) >= 20
), to_core AS (
    SELECT origin, target FROM near SEMI JOIN cores ON target = site
), reachable AS (
    SELECT * FROM to_core
    UNION
    SELECT reachable.origin, to_core.target
    FROM reachable JOIN to_core ON reachable.target = to_core.origin
)
SELECT y AS lat_index, x AS lon_index, n AS observations, site IS NOT NULL AS is_core,
       min(target)[1] AS hotspot_lat_index, min(target)[2] AS hotspot_lon_index
FROM sites LEFT JOIN cores ON site = [y, x] LEFT JOIN reachable ON origin = [y, x]
GROUP BY y, x, n, site
