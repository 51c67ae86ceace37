-- uses: volume_gate, load_pages, continent_boxes
-- The clean rows of the stored records, together with the loaded ones if those were too few.
WITH store AS (
    FROM occurrences
    UNION ALL BY NAME FROM load_pages WHERE NOT (SELECT passed FROM volume_gate)
), clean AS (
    SELECT species, CAST(floor(latitude / 5) * 5 AS INTEGER) AS lat_bin,
           CAST(floor(longitude / 5) * 5 AS INTEGER) AS lon_bin,
           coalesce(upper(trim(country_code, ' ')), 'UNKNOWN') AS code,
           coalesce(lower(trim(recorded_by, ' ')), 'anonymous') AS observer
    FROM store
    WHERE abs(latitude) < 1e9 AND abs(longitude) < 1e9 AND species IS NOT NULL
      AND year BETWEEN 1900 AND 2026 AND month BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY occurrence_id
                               ORDER BY (year, month, ingested_at) DESC) = 1
)
SELECT *, (SELECT coalesce(arg_min(name, priority), 'Other') FROM continent_boxes
           WHERE lat_bin BETWEEN south AND north AND lon_bin BETWEEN west AND east) AS continent
FROM clean
