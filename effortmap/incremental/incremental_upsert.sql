-- The latest version of each id among the stored rows and the feed.
SELECT * EXCLUDE (taxon_key, class_key, has_geospatial_issue, received_at)
FROM (SELECT * RENAME (ingested_at AS version_at) FROM occurrences
      UNION ALL BY NAME
      SELECT * RENAME (last_interpreted AS version_at) FROM occurrence_feed)
QUALIFY row_number() OVER (PARTITION BY occurrence_id
                           ORDER BY version_at DESC, message_id DESC NULLS FIRST) = 1
