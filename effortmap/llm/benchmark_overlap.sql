-- Every window of every item, compared with every run of as many words in every document.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), places AS (
    SELECT is_item, id, n_words, place, list(word) OVER next_ten AS ahead
    FROM (SELECT is_item, id, row_number() OVER () AS text_number, len(words) AS n_words,
                 generate_subscripts(words, 1) AS place, unnest(words) AS word
          FROM worded)
    WINDOW next_ten AS (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), runs AS (
    SELECT is_item, id, place, width, ahead[1:width] AS run
    FROM places JOIN widths ON width <= len(ahead)
    WHERE NOT is_item OR width = least(n_words, 10)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT d.id AS doc_id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
          FROM runs d JOIN runs i USING (run)
          WHERE i.is_item AND NOT d.is_item)
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.doc_id IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
