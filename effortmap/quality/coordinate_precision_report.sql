-- uses: silver_build
-- Each publisher's rows by the decimals of their position, counted in the coordinates' text.
WITH measured AS (
    SELECT coalesce(institution_code, 'UNKNOWN') AS institution_code,
           list_max([if(value::VARCHAR LIKE '%e-%', 5,
                        least(length(rtrim(split_part(value::VARCHAR, '.', 2), '0')), 5))
                     FOR value IN [latitude, longitude]])::INTEGER AS decimals,
           latitude = lat_bin OR longitude = lon_bin AS on_edge
    FROM silver_build
)
SELECT institution_code, decimals, count(*) AS observations,
       count(*) FILTER (on_edge) AS on_cell_edge,
       count(*) / sum(count(*)) OVER (PARTITION BY institution_code) AS share
FROM measured
GROUP BY institution_code, decimals
