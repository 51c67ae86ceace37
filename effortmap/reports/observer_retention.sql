-- uses: silver_build
-- The observers of each starting year who record so many years later.
WITH beginners AS (
    SELECT observer_key, min(year) AS first_year, count(*) OVER (PARTITION BY min(year)) AS cohort
    FROM silver_build
    WHERE observer_key NOT IN ('anonymous', '')
    GROUP BY observer_key
)
SELECT first_year, year - first_year AS years_later, count(DISTINCT observer_key) AS observers,
       count(*) AS observations, observers / cohort AS retention
FROM silver_build JOIN beginners USING (observer_key)
GROUP BY first_year, year, cohort
