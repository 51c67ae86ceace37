-- uses: degree_cells, land_cells
-- Every one-degree land cell, with its distance from the nearest sampled cell.
SELECT y AS lat_bin, x AS lon_bin, continent, coalesce(observations, 0) AS observations,
       (SELECT min(greatest(abs(d.lat_bin - y),
                            least(abs(d.lon_bin - x), 360 - abs(d.lon_bin - x))))
        FROM degree_cells AS d) AS steps_to_data
FROM land_cells LEFT JOIN degree_cells AS own ON own.lat_bin = y AND own.lon_bin = x
