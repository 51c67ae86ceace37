-- The values without a row in their lookup table.
SELECT relationship, child_value, count(*) AS row_count
FROM (SELECT 'species' AS relationship, species AS child_value
      FROM occurrences ANTI JOIN taxa ON species = taxon_name
      UNION ALL
      SELECT 'country', upper(trim(o.country_code, ' '))
      FROM occurrences AS o
      ANTI JOIN countries AS c ON upper(trim(o.country_code, ' ')) = c.country_code
      UNION ALL
      SELECT 'feed_taxon', CAST(taxon_key AS VARCHAR)
      FROM occurrence_feed ANTI JOIN taxa USING (taxon_key)
      UNION ALL
      SELECT 'taxon_parent', CAST(child.parent_key AS VARCHAR)
      FROM taxa AS child ANTI JOIN taxa AS parent ON child.parent_key = parent.taxon_key)
WHERE child_value IS NOT NULL
GROUP BY ALL
