-- uses: silver_build
-- The records of one species, observer and day that steps of at most 1 km connect.
WITH RECURSIVE sightings AS (
    SELECT *, radians(latitude) AS phi, radians(longitude) AS lam
    FROM silver_build
    WHERE observer_key NOT IN ('anonymous', '') AND abs(latitude) <= 90 AND abs(longitude) <= 180
), links AS (
    SELECT a.occurrence_id AS origin, b.occurrence_id AS target, b.institution_code
    FROM sightings AS a JOIN sightings AS b USING (species, observer_key, year, month, day)
    WHERE pow(sin((a.phi - b.phi) / 2), 2)
          + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)
          <= pow(sin(1 / 6371 / 2), 2)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.origin, links.target, links.institution_code
    FROM reachable JOIN links ON reachable.target = links.origin
)
SELECT origin AS occurrence_id, min(target) AS group_id, count(*) AS group_size,
       count(DISTINCT institution_code) AS institutions
FROM reachable
GROUP BY origin
HAVING count(*) > 1
