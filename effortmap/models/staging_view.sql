-- uses: silver_build
-- The clean rows, with the normalised country and observer in place of the raw ones.
SELECT * RENAME (country_code AS country)
FROM (SELECT * EXCLUDE (country_clean, observer_key)
               REPLACE (country_clean AS country_code, observer_key AS recorded_by)
      FROM silver_build)
