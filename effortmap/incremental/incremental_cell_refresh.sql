-- uses: silver_build, latest_messages, current_messages
-- Each cell before the feed, and recounted from scratch after it.
WITH applied AS (
    SELECT occurrence_id
    FROM latest_messages AS m
    ANTI JOIN occurrences AS o
           ON o.occurrence_id = m.occurrence_id AND o.ingested_at >= m.last_interpreted
), after_feed AS (
    SELECT grid_cell, count(*) AS n, count(DISTINCT species) AS kinds,
       ['Severely undersampled', 'Moderately undersampled', 'Near average', 'Oversampled']
           [1 + (count(*) > quantile_cont(count(*), 0.25) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.5) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.75) OVER peers)::INT] AS bias_category
    FROM (SELECT grid_cell, species FROM silver_build ANTI JOIN applied USING (occurrence_id)
          UNION ALL
          SELECT grid_cell, species FROM current_messages SEMI JOIN applied USING (occurrence_id))
    GROUP BY grid_cell
    WINDOW peers AS ()
)
SELECT grid_cell, coalesce(earlier, 0) AS observations_before, coalesce(n, 0) AS observations_after,
       coalesce(kinds, 0) AS unique_species, bias_category
FROM (SELECT grid_cell, count(*) AS earlier FROM silver_build GROUP BY grid_cell)
FULL JOIN after_feed USING (grid_cell)
