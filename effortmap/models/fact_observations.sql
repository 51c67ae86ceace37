-- uses: silver_build
-- Each clean row with its three hashed keys.
SELECT occurrence_id, md5(species) AS species_key, md5(grid_cell) AS geo_key,
       md5(year || '-' || month) AS date_key, observer_key AS recorded_by, institution_code,
       basis_of_record, occurrence_status, latitude, longitude, year, month, 1 AS observation_count
FROM silver_build
