-- uses: silver_build
-- Every taxonomy under which a species is filed.
SELECT DISTINCT md5(species) AS species_key, species,
       genus, family, taxon_order, taxon_class, kingdom
FROM silver_build
