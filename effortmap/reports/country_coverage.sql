-- uses: silver_build
-- Observations per area and per inhabitant of every listed country.
WITH covered AS (
    SELECT c.country_code, country_name, count(species) AS observations,
           count(DISTINCT species) AS unique_species,
           if(area_km2 > 0 AND isfinite(area_km2), 1000 * observations / area_km2, NULL)
               AS obs_per_1000_km2,
           if(population > 0, 1000000 * observations / population, NULL) AS obs_per_million_people
    FROM countries AS c
    LEFT JOIN silver_build AS s ON upper(trim(s.country_code, ' ')) = c.country_code
    GROUP BY c.country_code, country_name, area_km2, population
)
SELECT *, if(obs_per_1000_km2 IS NULL, NULL, rank() OVER (ORDER BY obs_per_1000_km2 NULLS LAST))
              AS undersampled_rank
FROM covered
