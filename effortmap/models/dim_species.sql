-- uses: silver_build
-- Each species with its most frequent name at every higher rank.
WITH prevailing AS (
    SELECT species, taxon_rank, name
    FROM silver_build
    UNPIVOT (name FOR taxon_rank IN (genus, family, taxon_order, taxon_class, kingdom))
    GROUP BY species, taxon_rank, name
    QUALIFY row_number() OVER (PARTITION BY species, taxon_rank ORDER BY count(*) DESC, name) = 1
)
SELECT md5(species) AS species_key, species,
       min(name) FILTER (taxon_rank = 'genus') AS genus,
       min(name) FILTER (taxon_rank = 'family') AS family,
       min(name) FILTER (taxon_rank = 'taxon_order') AS taxon_order,
       min(name) FILTER (taxon_rank = 'taxon_class') AS taxon_class,
       min(name) FILTER (taxon_rank = 'kingdom') AS kingdom
FROM (SELECT DISTINCT species FROM silver_build) LEFT JOIN prevailing USING (species)
GROUP BY species
