-- uses: silver_build
-- The accepted taxon at the end of each recorded name's chain of replacements.
WITH RECURSIVE starts AS (
    SELECT *
    FROM taxa
    WHERE taxon_rank = 'SPECIES'
    QUALIFY row_number() OVER (PARTITION BY taxon_name
                               ORDER BY accepted_key IS NOT NULL, taxon_key) = 1
), walks AS (
    SELECT taxon_name AS species, taxon_key, taxon_name, accepted_key, [taxon_key] AS path
    FROM starts
    UNION ALL
    SELECT species, t.taxon_key, t.taxon_name, t.accepted_key, list_append(path, t.taxon_key)
    FROM walks JOIN taxa AS t ON t.taxon_key = walks.accepted_key
    WHERE NOT list_contains(path, t.taxon_key)
)
SELECT species, observations,
       CASE WHEN species NOT IN (SELECT taxon_name FROM starts) THEN 'unmatched'
            WHEN path IS NULL THEN 'broken'
            WHEN len(path) = 1 THEN 'accepted' ELSE 'synonym' END AS status,
       taxon_key AS accepted_key, taxon_name AS accepted_name,
       CAST(len(path) - 1 AS INTEGER) AS hops
FROM (SELECT species, count(*) AS observations FROM silver_build GROUP BY species)
LEFT JOIN (SELECT * FROM walks WHERE accepted_key IS NULL) USING (species)
