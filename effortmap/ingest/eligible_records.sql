-- The distinct messages on birds that were present at a trusted position.
SELECT DISTINCT * EXCLUDE (taxon_key, class_key, has_geospatial_issue,
                           last_interpreted, received_at)
FROM occurrence_feed
WHERE class_key = 212 AND occurrence_status = 'PRESENT' AND NOT has_geospatial_issue
  AND NOT isnan(latitude) AND NOT isnan(longitude)
