-- uses: shape_edges
-- The one-degree cells whose centre lies in a land shape.
WITH centres AS (
    SELECT (i // 360 - 90)::INT AS y, (i % 360 - 180)::INT AS x FROM range(64800) AS cells(i)
), holders AS (
    SELECT y, x, shape_id, continent
    FROM centres JOIN shape_edges ON y + 0.5 >= south AND y + 0.5 < north
    WHERE x + 0.5 < x0 + (y + 0.5 - y0) / (y1 - y0) * (x1 - x0)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT y, x, arg_min(continent, shape_id) AS continent FROM holders GROUP BY y, x
