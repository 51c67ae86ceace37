-- uses: silver_build
-- Each unlisted name with the listed species that is closest to it, at most one edit away.
WITH listed AS (
    SELECT *, trim(regexp_replace(lower(taxon_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS target
    FROM taxa
    WHERE taxon_rank = 'SPECIES'
), targets AS (
    FROM listed
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY accepted_key IS NOT NULL, taxon_key) = 1
), unlisted AS (
    SELECT species, count(*) AS observations,
           trim(regexp_replace(lower(species), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain,
           regexp_replace(plain, ' (×|x|cf\.|aff\.|agg\.|sp\.)( .*)?$', '') AS name
    FROM silver_build ANTI JOIN listed ON species = taxon_name
    GROUP BY species
), one_apart AS (
    -- levenshtein counts bytes, of which a character has up to four.
    SELECT name, target, taxon_key, taxon_name
    FROM (SELECT *, unnest(range(length(name) + 1)) AS i
          FROM unlisted JOIN targets ON levenshtein(name, target) <= 4)
    WHERE left(name, i) = left(target, i)
      AND (name[i + 2:] IN (target[i + 1:], target[i + 2:]) OR name[i + 1:] = target[i + 2:])
), closest AS (
    FROM unlisted LEFT JOIN (SELECT DISTINCT * FROM one_apart) USING (name)
    QUALIFY rank() OVER (PARTITION BY species ORDER BY name != target) = 1
)
SELECT species, observations,
       CASE WHEN count(target) = 0 THEN 'none' WHEN count(target) > 1 THEN 'ambiguous'
            WHEN bool_or(plain = target) THEN 'case_or_spacing'
            WHEN bool_or(name = target) THEN 'qualified' ELSE 'misspelt' END AS match_type,
       if(count(target) = 1, min(taxon_key), NULL) AS taxon_key,
       if(count(target) = 1, min(taxon_name), NULL) AS taxon_name
FROM closest
GROUP BY species, observations
