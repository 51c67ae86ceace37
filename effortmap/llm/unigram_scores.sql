-- The columns of likelihood_scores that follow from counts alone. The empty word ends a text.
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT coalesce(sum(uses), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(uses, 0) + 0.5)
                 / (SELECT coalesce(sum(uses), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
