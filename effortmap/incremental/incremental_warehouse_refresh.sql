-- uses: eligible_records, monthly_distribution, continent_boxes
-- The monthly table before, and after the newest admitted messages have replaced stored rows.
WITH newer AS (
    SELECT * RENAME (last_interpreted AS ingested_at)
    FROM occurrence_feed AS feed SEMI JOIN eligible_records USING (message_id)
    WHERE NOT EXISTS (FROM occurrences AS stored
                      WHERE stored.occurrence_id = feed.occurrence_id
                        AND stored.ingested_at >= feed.last_interpreted)
    QUALIFY row_number() OVER (PARTITION BY occurrence_id
                               ORDER BY last_interpreted DESC, message_id DESC) = 1
), clean AS (
    SELECT species, year, month, floor(latitude / 5) * 5 AS lat_bin, floor(longitude / 5) * 5 AS lon_bin,
           coalesce(upper(trim(country_code, ' ')), 'UNKNOWN') AS code,
           coalesce(lower(trim(recorded_by, ' ')), 'anonymous') AS observer
    FROM (FROM occurrences ANTI JOIN newer USING (occurrence_id) UNION ALL BY NAME FROM newer)
    WHERE abs(latitude) < 1e9 AND abs(longitude) < 1e9 AND species IS NOT NULL
      AND year BETWEEN 1900 AND 2026 AND month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY occurrence_id
                               ORDER BY (year, month, ingested_at) DESC) = 1
), cells AS (
    SELECT lat_bin, lon_bin, first(code ORDER BY votes DESC, code) AS country,
           if(lat_bin >= 0, 'Northern', 'Southern') AS hemisphere,
           (SELECT coalesce(arg_min(name, priority), 'Other') FROM continent_boxes
            WHERE lat_bin BETWEEN south AND north AND lon_bin BETWEEN west AND east) AS continent
    FROM (SELECT lat_bin, lon_bin, code, count(*) AS votes FROM clean GROUP BY ALL)
    GROUP BY lat_bin, lon_bin
), afterwards AS (
    SELECT year, month, continent, country, hemisphere, count(*) AS n,
           count(DISTINCT species) AS species, count(DISTINCT observer) AS observers
    FROM clean JOIN cells USING (lat_bin, lon_bin)
    GROUP BY ALL
)
SELECT year, month, continent, country, hemisphere,
       coalesce(earlier.observations, 0) AS observations_before, coalesce(n, 0) AS observations,
       coalesce(species, 0) AS species_richness, coalesce(observers, 0) AS active_observers
FROM monthly_distribution AS earlier
FULL JOIN afterwards USING (year, month, continent, country, hemisphere)
