-- uses: silver_build
-- The clean rows off the globe, at 0/0, or far from their species' median latitude.
WITH marked AS (
    SELECT occurrence_id, species, latitude, longitude,
           CASE WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'off_globe'
                WHEN latitude = 0 AND longitude = 0 THEN 'zero_zero' END AS flaw
    FROM silver_build
), centred AS (
    SELECT *, abs(latitude - median(latitude) OVER (PARTITION BY species, flaw)) AS deviation
    FROM marked
)
SELECT occurrence_id, species, latitude, longitude, coalesce(flaw, 'latitude_outlier') AS reason
FROM centred
WINDOW peers AS (PARTITION BY species, flaw)
QUALIFY flaw IS NOT NULL
     OR count(*) OVER peers >= 20 AND deviation > 6 * greatest(median(deviation) OVER peers, 1)
