-- uses: silver_build
-- The first slip of the pen that would move a stray row to a settled cell of its country.
WITH settled AS (
    SELECT DISTINCT country_code AS country, floor(latitude / 5) * 5 AS south,
           floor(longitude / 5) * 5 AS west
    FROM settlements
    WHERE floor(latitude) BETWEEN -90 AND 89 AND floor(longitude) BETWEEN -180 AND 179
), stray AS (
    SELECT occurrence_id, upper(trim(country_code, ' ')) AS country, latitude, longitude,
           unnest([{'place': 1, 'repair': 'swap', 'y': longitude, 'x': latitude},
                   {'place': 2, 'repair': 'negate_latitude', 'y': -latitude, 'x': longitude},
                   {'place': 3, 'repair': 'negate_longitude', 'y': latitude, 'x': -longitude},
                   {'place': 4, 'repair': 'negate_both', 'y': -latitude, 'x': -longitude}],
                  recursive := true)
    FROM silver_build
    ANTI JOIN settled ON settled.country = upper(trim(country_code, ' '))
                     AND abs(lat_bin - south) <= 5 AND abs(lon_bin - west) IN (0, 5, 355, 360)
                     AND lon_bin BETWEEN -180 AND 180
)
SELECT occurrence_id, country, latitude, longitude, repair,
       y AS repaired_latitude, x AS repaired_longitude
FROM stray
SEMI JOIN settled ON settled.country = stray.country
                 AND south = floor(y / 5) * 5 AND west = floor(x / 5) * 5
QUALIFY row_number() OVER (PARTITION BY occurrence_id ORDER BY place) = 1
