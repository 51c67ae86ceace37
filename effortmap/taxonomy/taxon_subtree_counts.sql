-- uses: current_messages
-- The taxa, current feed records and cells at or below every taxon.
WITH RECURSIVE subtrees AS (
    SELECT taxon_key AS top, taxon_key AS member FROM taxa
    UNION
    SELECT top, taxon_key FROM subtrees JOIN taxa ON parent_key = member
)
SELECT taxa.taxon_key, taxon_rank, taxon_name, count(DISTINCT member) AS subtree_taxa,
       count(occurrence_id) AS observations, count(DISTINCT grid_cell) AS grid_cells
FROM taxa
JOIN subtrees ON top = taxa.taxon_key
LEFT JOIN current_messages AS record ON record.taxon_key = member
GROUP BY ALL
