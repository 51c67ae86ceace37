-- The stored rows and feed messages that pass the quality rules, with their derived columns.
-- Only feed messages have a message_id.
SELECT *,
       CAST(floor(latitude / 5) * 5 AS INTEGER) AS lat_bin,
       CAST(floor(longitude / 5) * 5 AS INTEGER) AS lon_bin,
       lat_bin || '_' || lon_bin AS grid_cell,
       coalesce(upper(trim(country_code, ' ')), 'UNKNOWN') AS country_clean,
       if(latitude >= 0, 'Northern', 'Southern') AS hemisphere,
       coalesce(lower(trim(recorded_by, ' ')), 'anonymous') AS observer_key
FROM (FROM occurrences UNION ALL BY NAME FROM occurrence_feed)
WHERE abs(latitude) < 1e9 AND abs(longitude) < 1e9 AND species IS NOT NULL
  AND year BETWEEN 1900 AND 2026 AND month BETWEEN 1 AND 12
