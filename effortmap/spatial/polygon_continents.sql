-- uses: silver_build, shape_edges
-- Each clean row's land shape, by counting the edges east of it.
WITH holders AS (
    SELECT occurrence_id, shape_id, continent
    FROM silver_build JOIN shape_edges ON latitude >= south AND latitude < north
    WHERE longitude < x0 + (latitude - y0) / (y1 - y0) * (x1 - x0)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT occurrence_id, min(shape_id) AS shape_id,
       coalesce(arg_min(continent, shape_id), 'Other') AS continent
FROM silver_build LEFT JOIN holders USING (occurrence_id)
GROUP BY occurrence_id
